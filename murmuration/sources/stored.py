"""Intermediate tables in the cluster's shared folder, which cut long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from murmuration.session import job_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't repeat the work behind it."""
    folder = job_folder(table.sparkSession, "tables", f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
