"""Constraint checks and set comparisons.  Each returns violations as rows; the caller decides
whether to stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: list[str], distinct_rows: bool = False) -> DataFrame:
    """Key values held by more than one counted row, with ``n`` the count.  With
    ``distinct_rows`` exact repeats count once.  Copies are removed and counts combined map-side,
    so a hot key or a large group of copies costs one row per task in each shuffle."""
    rows = df.dropDuplicates() if distinct_rows else df
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: list[str],
                      parent_on: list[str] | None = None) -> DataFrame:
    """Orphan key values of ``child`` with ``rows``, the number of child rows holding each.
    Null keys are exempt.  Children are counted per key before the anti-join, so the join sees one
    row per key."""
    parent_on = parent_on or on
    not_null = F.lit(True)
    for c in on:
        not_null = not_null & F.col(c).isNotNull()
    counted = child.filter(not_null).groupBy(*on).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_on, on)]).distinct()
    return counted.join(parents, on, "left_anti")


def column_rule_violations(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count rows breaking each ``(column, rule, violated-expression)`` in one pass over ``df`` and
    return one row per rule with at least one violation."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, rows bigint")
    counts = df.agg(*[F.count_if(expr).alias(f"c{i}") for i, (_, _, expr) in enumerate(rules)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"c{i}").cast("long").alias("rows"))
        for i, (col, rule, _) in enumerate(rules)])).alias("r")).select("r.*")
    return stacked.filter(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), "column_name", "rule", "rows")


def multiset_difference(source: DataFrame, target: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose multiplicity differs between two sides: ``side`` is ``missing`` when the source
    has more copies, ``extra`` when the target has, and ``n`` is the difference."""
    signed = source.select(*cols, F.lit(1).alias("_n")).union(target.select(*cols, F.lit(-1).alias("_n")))
    diff = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0)
    return diff.select(F.when(F.col("_n") > 0, F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
                       *cols, F.abs("_n").cast("long").alias("n"))


def copies_and_conflicts(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per distinct row with ``copies`` (input rows equal to it, nulls equal) and
    ``conflict`` (another distinct row shares its key, nulls equal).

    Copies are counted map-side before the shuffle, so a group of re-delivered copies crosses it
    as one row per task; the key window then sees distinct rows only.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    variants = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return grouped.select(*cols, "copies", (variants > 1).alias("conflict"))


def quarantine_reasons(df: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """Input rows with the reasons they are bad, as at most two rows per distinct input row, each
    with ``rows``, the number of input rows it stands for.

    Reasons: ``null_required`` (a NOT NULL column is null), ``duplicate_row`` (an exact copy of an
    earlier row) and ``key_conflict`` (its key is shared with a different row).  A distinct row's
    first copy carries its own reasons; its other copies become one row with ``rows`` = copies - 1
    that adds ``duplicate_row``.  Nothing is expanded, so a group of copies never becomes one
    task's work; ``reasons`` is empty for good rows, and every good row has ``rows`` = 1.
    """
    cols = df.columns
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    counted = copies_and_conflicts(df, key)
    own = [F.when(any_null, F.lit("null_required")), F.when(F.col("conflict"), F.lit("key_conflict"))]
    first = F.struct(F.lit(1).cast("long").alias("rows"), F.array_compact(F.array(*own)).alias("reasons"))
    rest = F.struct((F.col("copies") - 1).cast("long").alias("rows"), F.array_compact(F.array(
        own[0], F.lit("duplicate_row"), own[1])).alias("reasons"))
    parts = F.filter(F.array(first, rest), lambda p: p["rows"] > 0)
    return counted.select(*cols, F.inline(parts))
