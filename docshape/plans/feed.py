"""Jobs over the progress-event feed of modelling sessions and sizing runs: the batch forms of the
live views, and sizing projections from the statistics the runs polled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshape.functions.jsonv import as_long, as_map, is_object, vget
from docshape.functions.text import collection_name, gib, percent, readable_bytes, short_bytes
from docshape.operators import events as ev
from docshape.operators import sizing
from docshape.plans import cases
from docshape.plans.cases import case_files, production_document_count
from docshape.session import new_run_dir
from docshape.sources.sinks import write_json_record
from docshape.sources.tables import read_table


def raw_feed(spark: SparkSession, root: str) -> DataFrame:
    return ev.with_row_ref(read_table(spark, root, "progress_events"))


def events_of(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the whole feed (batch form of the streaming ingest)."""
    return ev.ingest_events(raw_feed(spark, root))


def delivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events with every line once, as it first arrived, however often it was delivered."""
    first = raw_feed(spark, root).groupBy("line").agg(F.min(F.struct("received_at", "_row_ref")).alias("first"))
    return ev.ingest_events(first.select("line", "first.*"))


def recent_events(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    return ev.recent_events(events_of(spark, root), n)


def coalesce_text_runs(spark: SparkSession, root: str) -> DataFrame:
    return ev.coalesce_text_runs(events_of(spark, root))


def approval_changes(spark: SparkSession, root: str) -> DataFrame:
    return ev.approval_changes(events_of(spark, root))


def settled_stats(spark: SparkSession, root: str) -> DataFrame:
    return ev.settled_stats(events_of(spark, root))


def database_stats(spark: SparkSession, root: str) -> DataFrame:
    return ev.database_stats(events_of(spark, root))


def events_per_type_window(spark: SparkSession, root: str) -> DataFrame:
    return ev.events_per_type_window(events_of(spark, root))


# Hourly counts stated in SQL over the raw feed: lines that are JSON objects with a non-empty
# string type are events, ts is the line's epoch seconds (else the arrival time).
HOURLY_EVENT_COUNTS_SQL = """
WITH l AS (SELECT received_at, line FROM progress_events WHERE json_valid(line)),
o AS (SELECT received_at, line FROM l WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.type') = 'VARCHAR'
        AND json_extract_string(line, '$.type') <> ''),
e AS (SELECT json_extract_string(line, '$.type') AS type, received_at,
             CASE WHEN json_type(line, '$.ts') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN make_timestamp(CAST(round(CAST(json_extract(line, '$.ts') AS DECIMAL(38, 9)) * 1000000) AS BIGINT))
                  ELSE received_at END AS ts
      FROM o)
SELECT date_trunc('hour', ts) AS window_start, type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE received_at > ts + INTERVAL 60 SECOND) AS BIGINT) AS late
FROM e GROUP BY ALL
"""


# Database totals per db_stats line stated in SQL over the raw feed: each raw line is one event
# (re-delivered lines count again), user collections are those whose name after the first dot
# does not start with "system.", and missing numbers count 0.
DATABASE_STATS_SQL = """
WITH l AS (SELECT row_number() OVER () AS rid, received_at, line FROM progress_events WHERE json_valid(line)),
o AS (SELECT rid, line FROM l WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.type') = 'VARCHAR'
        AND json_extract_string(line, '$.type') = 'db_stats' AND json_type(line, '$.id') IS NOT NULL
        AND json_type(line, '$.id') <> 'NULL'
      QUALIFY row_number() OVER (PARTITION BY json_extract_string(line, '$.id') ORDER BY received_at, line) = 1),
e AS (SELECT rid, json_extract_string(line, '$.id') AS event_id,
             CASE json_type(line, '$.case') WHEN 'VARCHAR' THEN json_extract_string(line, '$.case')
                  WHEN 'NULL' THEN NULL ELSE json_extract(line, '$.case')::VARCHAR END AS "case",
             TRY_CAST(json_extract(line, '$.poll') AS INTEGER) AS poll,
             CASE WHEN json_type(line, '$.collections') = 'ARRAY' THEN json_extract(line, '$.collections[*]') END AS colls
      FROM o),
c AS (SELECT rid, unnest(colls) AS c FROM e WHERE colls IS NOT NULL),
u AS (SELECT rid,
             coalesce(TRY_CAST(json_extract(c, '$.count') AS BIGINT), 0) AS n,
             coalesce(TRY_CAST(json_extract(c, '$.size') AS BIGINT), 0) AS s,
             coalesce(TRY_CAST(json_extract(c, '$.storageSize') AS BIGINT), 0) AS st,
             coalesce(TRY_CAST(json_extract(c, '$.totalIndexSize') AS BIGINT), 0) AS ix
      FROM c
      WHERE NOT (CASE WHEN strpos(coalesce(json_extract_string(c, '$.ns'), ''), '.') > 0
                      THEN substr(json_extract_string(c, '$.ns'), strpos(json_extract_string(c, '$.ns'), '.') + 1)
                      ELSE coalesce(json_extract_string(c, '$.ns'), '') END) LIKE 'system.%'),
t AS (SELECT rid, sum(n) AS n, sum(s) AS s, sum(st) AS st, sum(ix) AS ix FROM u GROUP BY rid)
SELECT e.event_id, e."case", e.poll, CAST(coalesce(t.n, 0) AS BIGINT) AS objects, CAST(coalesce(t.s, 0) AS BIGINT) AS dataSize,
       CAST(coalesce(t.st, 0) AS BIGINT) AS storageSize, CAST(coalesce(t.ix, 0) AS BIGINT) AS indexSize,
       CASE WHEN coalesce(t.n, 0) = 0 THEN NULL ELSE coalesce(t.s, 0) / t.n END AS avgObjSize
FROM e LEFT JOIN t ON e.rid = t.rid
"""


# Approval notifications stated in SQL over the raw feed.  An event without an id sorts after one
# with an id at the same arrival time, as the generated ids ("gen:...") do against the feed's ids.
APPROVAL_CHANGES_SQL = """
WITH l AS (SELECT received_at, line FROM progress_events WHERE json_valid(line)),
e AS (SELECT received_at, json_extract_string(line, '$.id') AS id,
             CASE json_type(line, '$.case') WHEN 'VARCHAR' THEN json_extract_string(line, '$.case')
                  WHEN 'NULL' THEN NULL ELSE json_extract(line, '$.case')::VARCHAR END AS "case",
             CASE json_type(line, '$.status') WHEN 'VARCHAR' THEN json_extract_string(line, '$.status')
                  WHEN 'NULL' THEN NULL ELSE json_extract(line, '$.status')::VARCHAR END AS status
      FROM l WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.type') = 'VARCHAR'
        AND json_extract_string(line, '$.type') = 'approval_changed'),
w AS (SELECT *, lag(status) OVER (PARTITION BY "case" ORDER BY received_at, id NULLS LAST) AS prev,
             row_number() OVER (PARTITION BY "case" ORDER BY received_at, id NULLS LAST) AS rn
      FROM e WHERE "case" IS NOT NULL),
k AS (SELECT * FROM w WHERE rn = 1 OR prev IS DISTINCT FROM status)
SELECT "case", CAST(row_number() OVER (PARTITION BY "case" ORDER BY received_at, id NULLS LAST) AS INTEGER) AS ordinal,
       status, received_at
FROM k
"""


def sizing_stage_progress(spark: SparkSession, root: str) -> DataFrame:
    return ev.stage_progress(events_of(spark, root))


def settled_database_stats(events: DataFrame) -> DataFrame:
    """Per case, the database totals of its settled poll."""
    chosen = ev.settled_stats(events).select("case", "event_id", "settled")
    return ev.database_stats(events).join(chosen, ["case", "event_id"], "inner")


def declared_collection_counts(spark: SparkSession, root: str) -> DataFrame:
    """(case, collection, productionDocumentCount) declared by every case's sizing inputs."""
    files = case_files(spark, root, "sizing_inputs")
    v = F.try_parse_json("content")
    parsed = files.select("case_name", v.alias("v")).filter(is_object(F.col("v")))
    colls = parsed.select("case_name", F.explode(as_map(vget(F.col("v"), "$.collections"))).alias("collection", "c"))
    return colls.select("case_name", "collection",
                        as_long(vget(F.col("c"), "$.productionDocumentCount")).alias("production_count"))


def scale_database(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """Per case, the settled database statistics projected to the case's production count.  ``events`` are the
    typed events when the caller has them already."""
    events = events if events is not None else events_of(spark, root)
    stats = settled_database_stats(events).withColumnRenamed("case", "case_name")
    counts = production_document_count(spark, root).select("case_name", "production_count")
    scaled = sizing.scale_database(stats.join(counts, "case_name", "left"))
    return scaled.select("case_name", "compression", "dataSizeProduction", "storageSizeProduction",
                         "indexSizeProduction", "diskRequired", "ramRequired", "basis", "warning")


def _settled_collections(events: DataFrame) -> DataFrame:
    chosen = ev.settled_stats(events).select("case", "event_id")
    polls = ev.db_stats_events(events).join(chosen, ["case", "event_id"], "inner")
    colls = polls.select(F.col("case").alias("case_name"), F.explode(ev.user_collections(F.col("collections"))).alias("c"))
    return colls.select("case_name", collection_name(F.col("c.ns")).alias("collection"), "c.*")


def scale_collections(spark: SparkSession, root: str) -> DataFrame:
    """Per case and measured collection of its settled poll, data and index bytes at the declared
    production count of that collection."""
    colls = _settled_collections(events_of(spark, root))
    declared = declared_collection_counts(spark, root)
    scaled = sizing.scale_collections(colls.join(declared, ["case_name", "collection"], "left"))
    return scaled.select("case_name", "collection", F.col("count").cast("long"), "production_count",
                         "dataSizeProduction", "indexSizeProduction", "warning")


def sizing_report_from_stats(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """Flat per-case report from the feed: the settled poll, its totals, the production count and
    the projected data, storage, index, disk and RAM, with readable sizes.  ``events`` are the
    typed events when the caller has them already."""
    events = events if events is not None else events_of(spark, root)
    stats = settled_database_stats(events).withColumnRenamed("case", "case_name")
    counts = production_document_count(spark, root)
    scaled = sizing.scale_database(stats.join(counts, "case_name", "left"))
    return scaled.select(
        "case_name", "event_id", "poll", "settled", "objects", "dataSize", "storageSize", "indexSize",
        "avgObjSize", "production_count", F.col("source").alias("count_source"), "compression",
        "dataSizeProduction", "storageSizeProduction", "indexSizeProduction", "diskRequired", "ramRequired",
        "basis", "warning", readable_bytes(F.col("diskRequired")).alias("disk_readable"),
        readable_bytes(F.col("ramRequired")).alias("ram_readable"),
        gib(F.col("diskRequired")).alias("disk_gib"), gib(F.col("ramRequired")).alias("ram_gib"))


def sizing_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One nested report per case: database statistics and projection, the per-collection
    projections (sorted by name) and readable sizes; written as JSON Lines and returned.

    The feed is parsed once and checkpointed to the shared folder, and both halves of the report
    read that, instead of each parsing every line again."""
    events = events_of(spark, root).checkpoint()
    flat = sizing_report_from_stats(spark, root, events)
    colls = sizing.scale_collections(
        _settled_collections(events).join(declared_collection_counts(spark, root), ["case_name", "collection"], "left"))
    per_case = colls.groupBy("case_name").agg(F.sort_array(F.collect_list(F.struct(
        "collection", "ns", F.struct("count", "size", "storageSize", "totalIndexSize").alias("collStats"),
        F.col("production_count").alias("productionDocumentCount"), "dataSizeProduction", "indexSizeProduction",
        "warning", readable_bytes(F.col("dataSizeProduction")).alias("dataReadable")))).alias("collections"))
    report = flat.join(per_case, "case_name", "left").select(
        "case_name",
        F.struct("event_id", "poll", "settled", "objects", "avgObjSize", "dataSize", "storageSize", "indexSize").alias("dbStats"),
        F.col("production_count").alias("databaseProductionDocumentCount"),
        F.struct("compression", "dataSizeProduction", "storageSizeProduction", "indexSizeProduction",
                 "diskRequired", "ramRequired", F.col("basis").alias("sizingBasis"), "warning").alias("databaseScaling"),
        F.coalesce(F.col("collections"), F.array().cast(per_case.schema["collections"].dataType)).alias("collections"),
        F.struct("diskRequired", "ramRequired", short_bytes(F.col("diskRequired")).alias("disk"),
                 short_bytes(F.col("ramRequired")).alias("ram"), F.col("disk_gib").alias("diskRequiredGb"),
                 F.col("ram_gib").alias("ramRequiredGb")).alias("atlas"))
    out = out or new_run_dir(spark, "sizing_report")
    write_json_record(report, f"{out}/reports")
    return spark.read.schema(report.schema).json(f"{out}/reports")


def report_agent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run log of all modelling sessions, stuck runs included."""
    return ev.agent_runs(delivered_events(spark, root))


def case_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Every case with its latest approval status, ``missing`` if it has none."""
    approvals = ev.latest_approvals(delivered_events(spark, root)).withColumnRenamed("case", "case_name")
    return read_table(spark, root, "case_files").select("case_name").distinct().join(approvals, "case_name", "left").withColumn(
        "approval_status", F.coalesce("approval_status", F.lit("missing")))


def reuse_approved_models(spark: SparkSession, root: str) -> DataFrame:
    """Cases that describe the same source schema, and an approved model that each unapproved one can take over.

    Schemas are equal when their sets of columns are, whatever the order, comments and letter case of names.
    """
    column = F.struct(F.lower("table_name").alias("t"), F.lower("column_name").alias("c"), "column_type", "required")
    schemas = cases.map_source_columns(spark, root).groupBy("case_name").agg(
        F.sha2(F.to_json(F.sort_array(F.collect_set(column))), 256).alias("schema"))
    named = case_approvals(spark, root).join(schemas, "case_name", "left")
    approved = F.col("approval_status") == "approved"
    groups = named.filter("schema IS NOT NULL").groupBy("schema").agg(
        F.count(F.lit(1)).alias("same_schema"), F.min(F.when(approved, F.col("case_name"))).alias("model"))
    return named.join(groups, "schema", "left").select(
        "case_name", F.coalesce("same_schema", F.lit(1)).cast("long").alias("same_schema"), "approval_status",
        F.when(~approved, F.col("model")).alias("reuse_from"))


def gate_sizing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Release check of every case: its approval, and all that keeps its sizing run from starting."""
    names = case_approvals(spark, root)

    specs = case_files(spark, root, "index_spec")
    broken = {
        "intake": cases.case_input_errors(spark, root).filter("kind = 'intake' AND NOT valid"),
        "sizing_inputs": cases.case_input_errors(spark, root).filter("kind = 'sizing_inputs' AND NOT valid"),
        "index_spec": specs.filter(~is_object(F.try_parse_json("content"))).select("case_name").union(
            cases.normalize_index_specs(spark, root).filter("error IS NOT NULL").select("case_name")),
    }
    found = [names.filter("approval_status <> 'approved'").withColumn("blocker", F.lit("not approved"))]
    found += [names.join(case_files(spark, root, kind), "case_name", "left_anti").withColumn("blocker", F.lit(f"missing {kind}")) for kind in broken]
    found += [rows.withColumn("blocker", F.lit(f"invalid {kind}")) for kind, rows in broken.items()]
    found += [cases.redundant_indexes(spark, root).withColumn("blocker", F.lit("redundant index"))]
    blockers = None
    for i, rows in enumerate(found):
        rows = rows.select("case_name", F.struct(F.lit(i).alias("place"), "blocker").alias("b"))
        blockers = rows if blockers is None else blockers.union(rows)
    per_case = blockers.groupBy("case_name").agg(F.array_sort(F.collect_set("b")).alias("b"))
    listed = F.coalesce(F.col("b.blocker"), F.array().cast("array<string>"))
    return names.join(per_case, "case_name", "left").select(
        "case_name", "approval_status", listed.alias("blockers"), (F.size(listed) == 0).alias("ready"))


def announce_sizing_results(spark: SparkSession, root: str) -> DataFrame:
    """A readable notice for each finished sizing run, with the collections its figures come from."""
    events = events_of(spark, root).checkpoint()
    finished = events.filter("type = 'pipeline_finished'").select(F.col("case").alias("case_name")).distinct()
    counts = production_document_count(spark, root).select("case_name", "production_count")
    anchors = cases.case_collections(spark, root).groupBy("case_name", "collection").agg(
        F.min(F.struct("anchor_table", "disposition")).alias("a"))
    colls = _settled_collections(events).join(anchors, ["case_name", "collection"], "left")
    average = F.when(F.col("count") > 0, F.floor(F.col("size") / F.col("count"))).cast("long")
    colls = colls.groupBy("case_name").agg(F.sort_array(F.collect_list(F.struct(
        F.col("collection").alias("name"), "a.anchor_table", "a.disposition", average.alias("avg_obj_size")))).alias("collections"))
    scaled = scale_database(spark, root, events).join(finished, "case_name", "left_semi")
    return scaled.join(counts, "case_name", "left").join(colls, "case_name", "left").select(
        "case_name", short_bytes(F.col("diskRequired")).alias("disk"), short_bytes(F.col("ramRequired")).alias("ram"),
        F.format_number("production_count", 0).alias("production_documents"), percent(F.col("compression")).alias("compression"),
        F.coalesce("collections", F.array().cast(colls.schema["collections"].dataType)).alias("collections"))
