"""Synthetic documents for sizing runs: rows from field rules, child arrays of random length and
totals split across lines.

Every random value is a hash of (seed, rule name, row id[, child number]), never a stateful
generator.  A row therefore gets the same values whichever task computes it, on any partitioning,
and a task rerun after a lost executor reproduces its rows exactly.  Generation starts from
``spark.range`` with an explicit partition count, so it spreads over the cluster with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANTISSA = (1 << 53) - 1


def hash_uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A uniform double in [0, 1) derived from the seed, a salt naming the draw, and the row's ids."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def hash_normal(seed: int, salt: str, *cols: Column) -> Column:
    """A standard normal draw by the Box–Muller transform of two hash uniforms."""
    u1 = 1.0 - hash_uniform(seed, salt + ":1", *cols)  # (0, 1], so the logarithm is finite
    u2 = hash_uniform(seed, salt + ":2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


# ---------------------------------------------------------------------------------------------
# Field rules.  Each rule turns (seed, field name, id columns) into a Column.


@dataclass(frozen=True)
class Padded:
    """``prefix`` + the id (plus ``offset``) left-padded with zeros to ``width`` digits."""
    prefix: str
    width: int
    offset: int = 0

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        n = ids[0] + F.lit(self.offset)
        for extra in ids[1:]:
            n = n * 100 + extra
        return F.concat(F.lit(self.prefix), F.lpad(n.cast("string"), self.width, "0"))


@dataclass(frozen=True)
class Const:
    value: object
    dtype: str | None = None

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        c = F.lit(self.value)
        return c.cast(self.dtype) if self.dtype else c


@dataclass(frozen=True)
class Choice:
    """One of ``values`` with equal chance."""
    values: tuple

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        k = len(self.values)
        i = F.least(F.floor(hash_uniform(seed, name, *ids) * k), F.lit(k - 1)).cast("int") + 1
        return F.element_at(F.array(*[F.lit(v) for v in self.values]), i)


@dataclass(frozen=True)
class Numbered:
    """One of ``count`` made-up texts of at least ``width`` digits, for columns with too many values for a list."""
    count: int
    width: int

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        n = IntRange(1, self.count).column(seed, name, ids).cast("string")
        return F.lpad(n, max(self.width, len(str(self.count))), "0")


@dataclass(frozen=True)
class IntRange:
    """An integer in [lo, hi], both ends included."""
    lo: int
    hi: int

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        span = self.hi - self.lo + 1
        return (F.lit(self.lo) + F.least(F.floor(hash_uniform(seed, name, *ids) * span),
                                         F.lit(span - 1))).cast("int")


@dataclass(frozen=True)
class DecimalRange:
    """A decimal uniform in [lo, hi] rounded to ``scale`` places."""
    lo: float
    hi: float
    precision: int = 18
    scale: int = 2

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        x = F.lit(self.lo) + (F.lit(self.hi) - F.lit(self.lo)) * hash_uniform(seed, name, *ids)
        return F.round(x, self.scale).cast(T.DecimalType(self.precision, self.scale))


@dataclass(frozen=True)
class DaysAgo:
    """A timestamp a whole number of days in [0, max_days] before ``as_of``; ``midnight`` truncates
    it to the start of its UTC day."""
    max_days: int
    as_of: datetime
    midnight: bool = False

    def column(self, seed: int, name: str, ids: list[Column]) -> Column:
        days = IntRange(0, self.max_days).column(seed, name, ids)
        ts = F.lit(self.as_of).cast("timestamp") - F.make_dt_interval(days=days)
        return F.date_trunc("day", ts) if self.midnight else ts


@dataclass(frozen=True)
class Expr:
    """A Column computed from other generated fields (given a dict of them by name)."""
    build: object

    def column(self, seed: int, name: str, ids: list[Column], fields: dict[str, Column] | None = None) -> Column:
        return self.build(fields or {})


def _columns(fields: dict[str, object], seed: int, ids: list[Column],
             given: dict[str, Column] | None = None) -> dict[str, Column]:
    """Columns of ``fields`` in order; an ``Expr`` sees the fields before it and ``given`` ones."""
    out: dict[str, Column] = dict(given or {})
    for name, rule in fields.items():
        if isinstance(rule, Expr):
            out[name] = rule.column(seed, name, ids, out)
        elif isinstance(rule, Column):
            out[name] = rule
        else:
            out[name] = rule.column(seed, name, ids)
    return {k: v for k, v in out.items() if k not in (given or {})}


def generate_rows(spark: SparkSession, n: int, fields: dict[str, object], seed: int,
                  partitions: int | None = None, id_col: str = "i") -> DataFrame:
    """``n`` rows numbered 1..n in ``id_col`` with one column per field rule."""
    parts = partitions or spark.sparkContext.defaultParallelism
    return generate_fields(spark.range(1, n + 1, 1, parts).withColumnRenamed("id", id_col), fields, seed, id_col)


def generate_fields(base: DataFrame, fields: dict[str, object], seed: int, id_col: str = "i") -> DataFrame:
    """``base`` with one column per field rule, drawn from the row's ``id_col``."""
    cols = _columns(fields, seed, [F.col(id_col)])
    return base.select("*", *[c.alias(k) for k, c in cols.items()])


# Rows that one task numbers at a time.
BLOCK_ROWS = 10_000


def rows_like(histogram: DataFrame, value: str, count: str, scale: float = 1.0, id_col: str = "i") -> DataFrame:
    """As many numbered rows for each ``value`` as its ``count`` says (times ``scale``), numbered from 1 without gaps.

    The rows have exactly the measured distribution, its longest tail included.  They are made in blocks spread over
    all tasks, so one very frequent value is no larger task than the rest; only the histogram itself, whose rows are
    distinct values, is summed in order.
    """
    upto = F.coalesce(F.sum(count).over(Window.orderBy(value)), F.lit(0))
    ends = histogram.select(value, F.round((upto - F.col(count)) * F.lit(scale)).cast("long").alias("_from"),
                            F.round(upto * F.lit(scale)).cast("long").alias("_to")).filter("_to > _from")
    blocks = ends.select(value, "_to", F.explode(F.sequence(F.col("_from"), F.col("_to") - 1, F.lit(BLOCK_ROWS).cast("long"))).alias("_from"))
    last = F.least(F.col("_to"), F.col("_from") + BLOCK_ROWS)
    return blocks.repartition("_from").select(F.explode(F.sequence(F.col("_from") + 1, last)).alias(id_col), value)


def child_count(mean: float, seed: int, salt: str, *ids: Column) -> Column:
    """``max(1, trunc(Normal(mean, 1)))`` children for the row identified by ``ids``."""
    draw = F.lit(float(mean)) + hash_normal(seed, salt, *ids)
    return F.greatest(F.lit(1), draw.cast("int"))


def generate_children(df: DataFrame, mean: float | Column, fields: dict[str, object], seed: int, into: str,
                      id_col: str = "i", number_field: str = "line_number") -> DataFrame:
    """Add an array ``into`` of children numbered 1..k in ``number_field``; field rules see (parent id, child number)
    as their ids.  k is drawn by ``child_count`` around a mean, or is a column that says how many (none for 0)."""
    k = mean if isinstance(mean, Column) else child_count(mean, seed, f"{into}:count", F.col(id_col))

    def child(n: Column) -> Column:
        cols = _columns(fields, seed, [F.col(id_col), n], {number_field: n})
        return F.struct(n.alias(number_field), *[c.alias(name) for name, c in cols.items()])

    numbers = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    return df.withColumn(into, F.transform(numbers, child))


def generate_allocations(df: DataFrame, total: float, count: Column, seed: int, into: str,
                         id_col: str = "i", low: float = 100.0, precision: int = 18, scale: int = 4) -> DataFrame:
    """Split ``total`` over ``count`` lines: each line but the last draws uniformly between ``low``
    and half of what remains (rounded to ``scale`` places) and the last takes the rest, so the
    amounts always sum to ``total`` exactly.  ``into`` is an array of (line_number, amount)."""
    dec = T.DecimalType(precision, scale)
    line_t = T.StructType([T.StructField("line_number", T.IntegerType()), T.StructField("amount", dec)])
    init = F.struct(F.lit(total).cast(dec).alias("remaining"), F.array().cast(T.ArrayType(line_t)).alias("lines"))

    def step(acc: Column, ln: Column) -> Column:
        rem = acc["remaining"]
        u = hash_uniform(seed, f"{into}:amount", F.col(id_col), ln)
        drawn = F.round(F.lit(low) + (rem.cast("double") / 2 - F.lit(low)) * u, scale).cast(dec)
        amount = F.when(ln == count, rem).otherwise(drawn)
        return F.struct((rem - amount).cast(dec).alias("remaining"),
                        F.array_append(acc["lines"], F.struct(ln.alias("line_number"), amount.alias("amount")))
                        .alias("lines"))

    split = F.aggregate(F.sequence(F.lit(1), count), init, step)
    return df.withColumn(into, split["lines"])
