"""Session labels computed from collapsed measurement groups.

A session is every group sharing (property_id, ga_session_id).  Its labels are
aggregates over those groups: either one row per session, or the same values
beside every group, from a window that reads the groups once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagevitals.schema import METRIC_NAMES

SESSION_KEY = ("property_id", "ga_session_id")


def session_labels(has_first_visit: Column, engaged: Column) -> list[Column]:
    """Columns user_type and session_engagement, from whether a first visit was seen (0 or 1) and the largest flag."""
    return [
        F.when(has_first_visit == 1, "New user").otherwise("Returning user").alias("user_type"),
        F.when(engaged > 0, "Engaged").otherwise("Not engaged").alias("session_engagement"),
    ]


def _first_visit() -> Column:
    return F.max((F.col("event_name") == "first_visit").cast("int"))


def label_sessions(groups: DataFrame) -> DataFrame:
    """One row per session with its user type and engagement labels.

    `New user` when some group of the session is named `first_visit`: a
    first_visit hidden in an id-less group whose smallest name is another name
    does not count.  `Engaged` when the largest engagement flag over the
    session's groups is above 0; NULL counts as not engaged.
    """
    return groups.groupBy(*SESSION_KEY).agg(
        *session_labels(_first_visit(), F.max("session_engaged")),
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(F.col("event_name").isin(*METRIC_NAMES)).alias("n_metric_groups"),
    )


def with_session_labels(groups: DataFrame) -> DataFrame:
    """Every group with the labels that `label_sessions` gives its session."""
    session = Window.partitionBy(*SESSION_KEY)
    return groups.select("*", *session_labels(_first_visit().over(session), F.max("session_engaged").over(session)))
