"""Tables that a job writes for its own later steps, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from murmuration.session import job_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return job_folder(spark, f"{name}-{uuid.uuid4().hex}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't repeat the work behind it."""
    folder = new_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
