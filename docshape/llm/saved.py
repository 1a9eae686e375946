"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docshape.session import new_run_dir


def saved(df: DataFrame, job: str, *by: str) -> DataFrame:
    """The same rows, written once and read back: later steps neither repeat the work nor depend on the
    executors that did it. The table stays below `spark.checkpoint.dir` until that folder is cleaned.
    Rows that differ in the columns `by` lie in different files, so that a filter on these skips the others."""
    path = new_run_dir(df.sparkSession, job)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
