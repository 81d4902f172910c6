"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trafficpulse.session import scratch_path


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so nothing before it runs again.

    The table survives lost executors.  Its folder lies under ``spark.checkpoint.dir`` and is
    the caller's to clear with the rest of that folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
