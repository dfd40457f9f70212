"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    The result no longer depends on the tasks that made it, so a lost executor
    costs nothing but the tasks it was running.
    """
    spark = frame.sparkSession
    path = run_folder(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
