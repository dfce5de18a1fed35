import tempfile

import pytest

from pagevitals.__main__ import main, report_jobs


def test_lists_the_report_jobs():
    jobs = report_jobs()
    assert {"web_vitals_summary", "vitals_p75_by_day_metric", "session_facts", "approx_top_pages"} <= set(jobs)


def test_report_and_refresh_from_the_command_line(spark, sf_small):
    out = tempfile.mkdtemp(prefix="pagevitals-cli-")
    assert main(["report", "daily_active_users", "--data", sf_small, "--out", f"{out}/dau"]) == 0
    assert spark.read.parquet(f"{out}/dau").count() > 0
    assert main(["refresh", "--data", sf_small, "--property", "318406275", "--table", f"{out}/summary"]) == 0
    assert main(["validate", "--data", sf_small, "--root", f"{out}/checked"]) == 0
    assert main(["refresh", "--validated", f"{out}/checked", "--property", "318406275", "--table", f"{out}/clean"]) == 0
    with pytest.raises(ValueError):
        main(["refresh", "--data", sf_small, "--property", "31x", "--table", f"{out}/bad"])
