"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pagevitals.context import checkpoint_root


def new_folder(df: DataFrame, name: str) -> str:
    """A path for one run's table under the shared checkpoint folder."""
    return f"{checkpoint_root(df.sparkSession)}/pagevitals-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs one stage and not the whole
    job, and keeps costly steps from running once per reader.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
