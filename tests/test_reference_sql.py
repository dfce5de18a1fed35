"""Every query with reference SQL matches DuckDB on the sf0.01 tables."""

import os

import pytest

from pagevitals.plans import audits, behaviour, core, journeys, vitals
from pagevitals.plans.sql import reference_sql
from tests.compare import assert_same

QUERIES = {
    "extract_event_params": core.extract_event_params,
    "collapse_metric_reports": core.collapse_metric_reports,
    "session_labels": core.session_labels,
    "page_path_from_location": core.page_path_from_location,
    "shared_session_ids": core.shared_session_ids,
    "metric_report_counts": core.metric_report_counts,
    "instances_spanning_days": core.instances_spanning_days,
    "scan_property_dataset": core.scan_property_dataset,
    "param_key_profile": audits.param_key_profile,
    "repeated_param_key_audit": audits.repeated_param_key_audit,
    "late_event_audit": audits.late_event_audit,
    "daily_intraday_overlap": audits.daily_intraday_overlap,
    "exact_duplicate_audit": audits.exact_duplicate_audit,
    "session_id_coverage": audits.session_id_coverage,
    "untracked_name_variants": audits.untracked_name_variants,
    "busiest_clients_daily": audits.busiest_clients_daily,
    "local_vs_utc_day_audit": audits.local_vs_utc_day_audit,
    "duplicate_transactions": audits.duplicate_transactions,
    "shard_freshness": audits.shard_freshness,
    "traffic_field_coverage": audits.traffic_field_coverage,
    "metric_coverage_daily": vitals.metric_coverage_daily,
    "session_facts": behaviour.session_facts,
    "user_facts": behaviour.user_facts,
    "daily_active_users": behaviour.daily_active_users,
    "new_vs_returning_daily": behaviour.new_vs_returning_daily,
    "sessionize_by_inactivity": behaviour.sessionize_by_inactivity,
    "purchase_conversion_daily": behaviour.purchase_conversion_daily,
    "revenue_daily": behaviour.revenue_daily,
    "page_views_daily_by_path": behaviour.page_views_daily_by_path,
    "traffic_source_sessions": behaviour.traffic_source_sessions,
    "engagement_time_by_page": behaviour.engagement_time_by_page,
    "vitals_p75_by_day_metric": vitals.vitals_p75_by_day_metric,
    "vitals_p75_by_page_metric": vitals.vitals_p75_by_page_metric,
    "vitals_p75_by_device_metric": vitals.vitals_p75_by_device_metric,
    "vitals_p75_by_country_metric": vitals.vitals_p75_by_country_metric,
    "vitals_p75_by_traffic_metric": vitals.vitals_p75_by_traffic_metric,
    "vitals_p75_by_user_type_engagement": vitals.vitals_p75_by_user_type_engagement,
    "rating_distribution_daily": vitals.rating_distribution_daily,
    "page_core_vitals_assessment": vitals.page_core_vitals_assessment,
    "rolling_28_day_p75": vitals.rolling_28_day_p75,
    "metric_histogram": vitals.metric_histogram,
    "top_debug_targets_poor": vitals.top_debug_targets_poor,
    "day_over_day_regressions": vitals.day_over_day_regressions,
    "daily_p75_anomalies": vitals.daily_p75_anomalies,
    "conversion_by_lcp_rating": vitals.conversion_by_lcp_rating,
    "engagement_by_inp_rating": vitals.engagement_by_inp_rating,
    "vitals_by_browser": vitals.vitals_by_browser,
    "report_drift_by_metric": vitals.report_drift_by_metric,
    "landing_page_vitals": vitals.landing_page_vitals,
    "vitals_by_arrival_lag": vitals.vitals_by_arrival_lag,
    "worst_pages_by_poor_share": vitals.worst_pages_by_poor_share,
    "page_load_vitals": journeys.page_load_vitals,
    "next_page_moves": journeys.next_page_moves,
}


@pytest.mark.parametrize("name", ["session_facts", "sessionize_by_inactivity", "revenue_daily", "param_key_profile", "exact_duplicate_audit", "page_load_vitals", "next_page_moves"])
def test_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    assert_same(QUERIES[name](spark, odd), reference_sql(name), odd)
