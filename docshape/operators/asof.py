"""As-of lookup: for each left row, the latest right row at or before its time.

Both sides are put into one order of time and cut into ranges of about equal size. Within a range each left row takes the
last right row before it; a range without one takes what the ranges before it hand on, one value each. Work grows
with the number of rows, however many share a day or a second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshape.session import new_run_dir


def asof_latest(left: DataFrame, right: DataFrame, left_time: str, right_time: str, values: list[str],
                into: str = "asof", ties: Sequence[str] = ()) -> DataFrame:
    """Distinct ``left`` rows with ``into``: a struct of ``values`` from the latest ``right`` row whose
    ``right_time`` is at or before ``left_time`` (null when there is none, or no ``left_time``).

    Of right rows with equal times the one greatest in ``ties`` counts, then the one greatest in ``values``.
    """
    spark = left.sparkSession
    value = F.struct(*values)
    rgt = right.filter(F.col(right_time).isNotNull()).select(
        F.col(right_time).alias("time"), F.lit(0).alias("side"), F.struct(*ties, value.alias("value")).alias("given"))
    lft = left.dropDuplicates().select(F.col(left_time).alias("time"), F.lit(1).alias("side"), F.struct(*left.columns).alias("row"))
    order = ["time", "side", "given"]
    ranges = rgt.unionByName(lft, allowMissingColumns=True).repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    # Written once: range bounds come from a sample, so a second run could cut elsewhere.
    path = new_run_dir(spark, "asof")
    ranges.write.parquet(path)
    ranges = spark.read.schema(ranges.schema).parquet(path)

    newest = ranges.groupBy("range").agg(F.max(F.when(F.col("side") == 0, F.struct(*order))).alias("newest"))
    # One row for each range: ordering these needs no partitioning key.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = newest.select("range", F.last("newest.given.value", ignorenulls=True).over(before).alias("handed"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = ranges.withColumn("last", F.last("given.value", ignorenulls=True).over(within)).filter(F.col("side") == 1)
    found = F.when(F.col("time").isNotNull(), F.coalesce("last", "handed"))
    return carried.join(F.broadcast(handed), "range").select("row.*", found.alias(into))
