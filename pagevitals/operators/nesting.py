"""Sessions as nested rows: each with its measurements in arrays of bounded length.

A nested table answers questions about whole sessions from one row group, without
shuffling their measurements again.  A session with more measurements than an array
may hold takes up several rows, so that no row grows with a busy session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagevitals.operators.sessions import SESSION_KEY, session_labels
from pagevitals.operators.summary import summary_columns
from pagevitals.schema import METRIC_NAMES

#: Measurements in one array at most.
CHUNK_ROWS = 1000


def nest_session_events(groups: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Pack each session's collapsed groups into arrays of at most `chunk_rows` structs.

    Returns property_id, ga_session_id, chunk (from 0), n_events and events, whose structs
    hold the other columns of `groups`, ordered by metric id with the session's markers
    (no id) first.
    """
    place = F.row_number().over(Window.partitionBy(*SESSION_KEY).orderBy("metric_id"))
    event = F.struct("metric_id", *[c for c in groups.columns if c not in (*SESSION_KEY, "metric_id")]).alias("event")
    chunked = groups.select(*SESSION_KEY, F.floor((place - 1) / chunk_rows).cast("int").alias("chunk"), event)
    return chunked.groupBy(*SESSION_KEY, "chunk").agg(F.sort_array(F.collect_list("event")).alias("events")).select(*SESSION_KEY, "chunk", F.size("events").alias("n_events"), "events")


def unnest_session_events(nested: DataFrame) -> DataFrame:
    """The summary rows of nested sessions: labels from all arrays of a session, then one row per measurement.

    A session's arrays are searched in place; only what they say about its labels meets in
    a window, one small row per array beside the array itself.
    """
    first_visit = F.exists("events", lambda e: F.coalesce(e["event_name"] == "first_visit", F.lit(False))).cast("int")
    engaged = F.array_max(F.transform("events", lambda e: e["session_engaged"]))
    session = Window.partitionBy(*SESSION_KEY)
    labels = session_labels(F.max(first_visit).over(session), F.max(engaged).over(session))
    metrics = F.filter("events", lambda e: e["event_name"].isin(*METRIC_NAMES))
    return summary_columns(nested.select(*SESSION_KEY, *labels, metrics.alias("events")).select(*SESSION_KEY, "user_type", "session_engagement", F.inline("events")))
