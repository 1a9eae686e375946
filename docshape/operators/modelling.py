"""Document modelling: projections, embedding children as ordered arrays, and the inverse.

Children are always aggregated per parent key *before* the join to the parent: joining first would
give a childless parent one all-null element and multiply rows when several children are embedded.
All operators share one hash partitioning on the parent key, so the aggregates and the joins that
follow them reuse a single shuffle per input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows, copies removed map-side before the shuffle.

    A group of re-delivered copies, however large, crosses the exchange as one row per task, and
    the exchange hashes whole rows, so the distinct rows of a hot key spread over tasks too.  Steps
    that follow aggregate per key with their own partial aggregation.
    """
    return df.dropDuplicates()


def map_columns(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Column -> field projection of a separate collection: ``{field: column or expression}``."""
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def empty_array_like(df: DataFrame, name: str) -> Column:
    return F.array().cast(df.schema[name].dataType)


def child_arrays(child: DataFrame, on: list[str], into: str, fields: list[str],
                 order_by: list[str], distinct: bool = True) -> DataFrame:
    """One row per parent key with the sorted array of its children.

    Elements hold ``fields`` (the parent key is dropped from them) and are ordered by ``order_by``
    then the remaining fields; ``distinct`` keeps exact repeats once.
    """
    sort_cols = order_by + [f for f in fields if f not in order_by]
    # One flat struct in sort order: sorting it orders the children, and a projection then puts
    # the fields in document order.  (A struct nesting a sort key and a payload costs several
    # times more to aggregate and sort.)
    arr = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in sort_cols])))
    rows = child.select(*on, *[c for c in sort_cols if c not in on])
    if distinct:  # before the arrays are built, so that copies combine map-side and no array is searched
        rows = rows.distinct()
    return rows.groupBy(*on).agg(
        F.transform(arr, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(into))


def embed_children(parent: DataFrame, child: DataFrame, on: list[str], into: str,
                   fields: list[str], order_by: list[str], distinct: bool = True) -> DataFrame:
    """One document per parent row with an ordered child array; a childless parent gets ``[]`` and
    children without a parent are left out (see ``orphans``)."""
    arrays = child_arrays(child, on, into, fields, order_by, distinct)
    joined = parent.join(arrays, on, "left")
    return joined.withColumn(into, F.coalesce(F.col(into), empty_array_like(joined, into)))


def orphans(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    """Child rows whose parent key is absent; rows with a null key part are exempt."""
    not_null = F.lit(True)
    for c in on:
        not_null = not_null & F.col(c).isNotNull()
    return child.filter(not_null).join(parent.select(*on).distinct(), on, "left_anti")


def flatten_children(docs: DataFrame, array: str, keep: list[str], outer: bool = False) -> DataFrame:
    """Inverse of embedding: one row per element with the parent's ``keep`` columns.  ``outer``
    keeps a parent with an empty array as one row of nulls, like the legacy LEFT JOIN."""
    elem_type = docs.schema[array].dataType.elementType
    gen = F.inline_outer(array) if outer else F.inline(array)
    out = docs.select(*keep, gen)
    return out.select(*keep, *[F.col(f.name) for f in elem_type.fields])


def embed_latest(parent: DataFrame, events: DataFrame, on: list[str], into: str,
                 fields: list[str], newest_first: list[Column], n: int = 5,
                 count_as: str = "event_count") -> DataFrame:
    """Keep the newest ``n`` distinct events inline, newest first, with the total distinct count.

    The rank filter is a per-key top-k that Spark runs as a WindowGroupLimit before sorting the
    whole group, so a parent with a very long trail keeps only ``n`` rows per task.
    """
    ev = events.select(*on, *fields).dropDuplicates()
    counts = ev.groupBy(*on).agg(F.count(F.lit(1)).alias(count_as))
    w = Window.partitionBy(*on).orderBy(*newest_first)
    top = ev.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    arrays = top.groupBy(*on).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rank", *fields))),
                    lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(into))
    joined = parent.join(counts, on, "left").join(arrays, on, "left")
    return (joined.withColumn(count_as, F.coalesce(F.col(count_as), F.lit(0)).cast("long"))
            .withColumn(into, F.coalesce(F.col(into), empty_array_like(joined, into))))


def embed_references(parent: DataFrame, bridge: DataFrame, on: list[str], ref: str, into: str) -> DataFrame:
    """Collapse an M:N bridge to a sorted array of distinct references per parent (``[]`` if none)."""
    refs = bridge.filter(F.col(ref).isNotNull()).groupBy(*on).agg(
        F.array_sort(F.collect_set(ref)).alias(into))
    joined = parent.join(refs, on, "left")
    return joined.withColumn(into, F.coalesce(F.col(into), empty_array_like(joined, into)))


@dataclass(frozen=True)
class Embedded:
    """A child table embedded as an ordered array, with the tables embedded in its own rows.  ``latest`` keeps only
    that many elements, the first ones by ``newest_first``, and counts all of them."""
    table: str
    into: str
    on: list[str]
    fields: list[str]
    order_by: list[str]
    latest: int | None = None
    newest_first: list[str] = field(default_factory=list)
    embedded: list[Embedded] = field(default_factory=list)


@dataclass(frozen=True)
class Collection:
    """One collection of a document model: its anchor table and embedded children."""
    name: str
    anchor: str
    columns: list[str] | None = None
    embedded: list[Embedded] = field(default_factory=list)


def embed_all(rows: DataFrame, embedded: list[Embedded], tables: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with an array for each embedded table, the deepest tables nested first."""
    for emb in embedded:
        flat = distinct_rows(tables[emb.table].select(*dict.fromkeys([*emb.on, *emb.fields])))
        child = embed_all(flat, emb.embedded, tables)
        fields = emb.fields + child.columns[len(flat.columns):]
        if emb.latest:
            order = [F.col(c).desc() for c in emb.newest_first]
            rows = embed_latest(rows, child, emb.on, emb.into, fields, order, emb.latest, count_as=f"{emb.into}_count")
        else:
            rows = embed_children(rows, child, emb.on, emb.into, fields, emb.order_by, distinct=False)
    return rows


def apply_model(tables: dict[str, DataFrame], model: list[Collection]) -> dict[str, DataFrame]:
    """Build every collection of a model as one lazy plan each: the distinct rows of its anchor table with every
    embedded child aggregated and left-joined on the shared key."""
    out: dict[str, DataFrame] = {}
    for coll in model:
        anchor = tables[coll.anchor]
        out[coll.name] = embed_all(distinct_rows(anchor.select(*coll.columns) if coll.columns else anchor), coll.embedded, tables)
    return out


def plan_nesting(anchors: dict[str, str], parents: dict[str, str], columns: dict[str, list[str]],
                 keys: dict[str, list[str]], latest: dict[str, int] | None = None) -> list[Collection]:
    """The collections of a model that is given as tables and their parents.

    ``anchors`` names the anchor table of each collection, ``parents`` the table whose rows hold each embedded table.
    A child finds its parent by the parent's primary key, which its own columns repeat; it is embedded as
    ``<table>s``, ordered by the rest of its own key.  ``latest`` limits arrays to their newest elements.  Embedded
    tables that no anchor leads to are an error, because their rows would be lost.
    """
    placed: set[str] = set()

    def children(parent: str) -> list[Embedded]:
        found = []
        for table in sorted(t for t, p in parents.items() if p == parent):
            on = keys[parent]
            if not on or not set(on) <= set(columns[table]):
                raise ValueError(f"{table} does not hold the primary key of {parent}")
            placed.add(table)
            own = [c for c in keys[table] if c not in on]
            rest = [c for c in columns[table] if c not in on]
            found.append(Embedded(table, f"{table}s", on, rest, own, (latest or {}).get(table),
                                  own + [c for c in rest if c not in own], children(table)))
        return found

    model = [Collection(name, anchor, columns[anchor], children(anchor)) for name, anchor in sorted(anchors.items())]
    if lost := sorted(set(parents) - placed):
        raise ValueError(f"no collection leads to the embedded tables {', '.join(lost)}")
    return model
