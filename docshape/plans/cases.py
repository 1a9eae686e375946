"""Jobs over the files of many migration cases: index extraction and audits, input validation,
the intake catalog, production counts and index retargeting.

``case_files`` holds one row per file (case_name, path, kind, content); every job runs over all
cases at once, grouped by ``case_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshape.functions.jsonv import as_long, as_map, as_text, is_integer, is_number, is_object, vget
from docshape.functions.text import database_slug
from docshape.operators import indexes as ix
from docshape.operators.ddl import tables_of
from docshape.operators.modelling import apply_model, plan_nesting
from docshape.operators.validation import record_errors
from docshape.session import new_run_dir
from docshape.sources.sinks import write_collection
from docshape.sources.tables import read_table


def case_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "case_files").filter(F.col("kind") == kind)


def extract_indexes(spark: SparkSession, root: str) -> DataFrame:
    """One row per CREATE [UNIQUE] INDEX statement of every DDL script."""
    files = case_files(spark, root, "ddl").select("case_name", "path", "content")
    return ix.extract_indexes(files).select("case_name", "path", "ordinal", "index_name", "collection",
                                            "fields", "unique")


_PIECES_SQL = r"""
WITH p AS (SELECT case_name, path, unnest(string_split(content, ';')) AS piece,
                  generate_subscripts(string_split(content, ';'), 1) - 1 AS ordinal
           FROM case_files WHERE kind = 'ddl'),
c AS (SELECT case_name, path, ordinal, regexp_replace(piece, '--[^\n]*', '', 'g') AS piece FROM p),
m AS (SELECT case_name, path, ordinal,
             regexp_extract(piece, '(?i)CREATE\s+(UNIQUE\s+)?INDEX\s+([A-Za-z0-9_]+)\s+ON\s+([A-Za-z0-9_]+)\s*\(([^)]+)\)',
                            ['u', 'name', 'tbl', 'cols']) AS g
      FROM c WHERE regexp_matches(piece, '(?i)CREATE\s+(UNIQUE\s+)?INDEX\s+([A-Za-z0-9_]+)\s+ON\s+([A-Za-z0-9_]+)\s*\(([^)]+)\)')),
x AS (SELECT case_name, path, CAST(ordinal AS INTEGER) AS ordinal, g.name AS index_name, lower(g.tbl) AS collection,
             list_filter(list_transform(string_split(g.cols, ','), lambda e: regexp_extract(e, '(\S+)', 1)), lambda f: f <> '') AS fields,
             g.u <> '' AS "unique"
      FROM m)
"""

EXTRACTED_INDEXES_SQL = _PIECES_SQL + "SELECT * FROM x"


def audit_case_indexes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index pairs of one case and collection with the same uniqueness where one field list is a
    strict prefix of the other (directions ignored), shorter first; repeated definitions once.  How
    many pieces of each case's scripts were skipped is written beside it (``out/skipped_pieces``)."""
    out = out or new_run_dir(spark, "audit_case_indexes")
    write_collection(skipped_ddl_pieces(spark, root), f"{out}/skipped_pieces")
    found = extract_indexes(spark, root).select("case_name", "collection", F.col("index_name").alias("name"),
                                                "fields", "unique").distinct()
    pairs = ix.prefix_pairs(found, ["case_name", "collection", "unique"])
    return pairs.select("case_name", "collection", "shorter", "longer", "shorter_fields", "longer_fields", "unique")


def skipped_ddl_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the non-blank DDL pieces that are not index statements (tables, queries, names
    the extractor does not take)."""
    return ix.skipped_pieces(case_files(spark, root, "ddl"), ["case_name"])


REDUNDANT_DDL_INDEXES_SQL = _PIECES_SQL + """,
d AS (SELECT DISTINCT case_name, collection, index_name AS name, fields, "unique" FROM x)
SELECT a.case_name, a.collection, a.name AS shorter, b.name AS longer, a.fields AS shorter_fields,
       b.fields AS longer_fields, a."unique"
FROM d a JOIN d b ON a.case_name = b.case_name AND a.collection = b.collection AND a."unique" = b."unique"
 AND len(a.fields) < len(b.fields) AND b.fields[1:len(a.fields)] = a.fields
"""


def normalize_index_specs(spark: SparkSession, root: str) -> DataFrame:
    """Index-spec JSON of every case, one row per declared index with normalised key directions."""
    specs = case_files(spark, root, "index_spec").select("case_name", "content")
    return ix.normalize_index_specs(specs)


def well_formed_specs(spark: SparkSession, root: str) -> DataFrame:
    n = normalize_index_specs(spark, root).filter(F.col("error").isNull() & F.col("keys").isNotNull())
    return n.withColumn("fields", F.transform("keys", lambda k: k["field"]))


def redundant_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with equal options (unique, sparse, partial filter) where the shorter field list is a
    strict prefix of the longer; dropping a unique shorter index would lose a constraint."""
    specs = well_formed_specs(spark, root)
    pairs = ix.prefix_pairs(specs, ["case_name", "collection", "unique", "sparse", "partial_filter"])
    return pairs.select("case_name", "collection", "shorter", "longer", (~F.col("unique")).alias("safe_to_drop"))


def index_prefix_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every prefix the declared indexes can serve, with the indexes serving it."""
    return ix.prefix_coverage(well_formed_specs(spark, root), ["case_name", "collection"])


def case_input_errors(spark: SparkSession, root: str) -> DataFrame:
    """Intake and sizing-input files checked against their rules, with the messages of every
    broken rule."""
    files = read_table(spark, root, "case_files").filter(F.col("kind").isin("intake", "sizing_inputs"))
    checked = files.select("case_name", "path", "kind", record_errors(F.col("content"), F.col("kind")).alias("errors"))
    return checked.select("case_name", "path", "kind", (F.size("errors") == 0).alias("valid"),
                          F.size("errors").cast("int").alias("error_count"), "errors")


def validate_case_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate every intake and sizing-input file; the messages are written beside the flags
    (``out/errors``) and the flags are returned."""
    out = out or new_run_dir(spark, "validate_case_inputs")
    write_collection(case_input_errors(spark, root), f"{out}/errors")
    return spark.read.parquet(f"{out}/errors").drop("errors")


def case_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per case and table of its intake's production row counts."""
    files = case_files(spark, root, "intake")
    v = F.try_parse_json("content")
    parsed = files.select("case_name", v.alias("v")).filter(is_object(F.col("v")))
    counts = as_map(vget(F.col("v"), "$.productionRowCounts"))
    rows = parsed.select("case_name", "v", counts.alias("m")).filter(F.col("m").isNotNull()).select(
        "case_name", "v", F.explode("m").alias("table_name", "value"))
    name = as_text(vget(F.col("v"), "$.useCaseName"))
    latency = vget(F.col("v"), "$.queryLatencySlaMs")
    return rows.select(
        "case_name", name.alias("use_case_name"), database_slug(name).alias("database"),
        F.when(is_number(latency), F.try_variant_get(latency, "$", "double")).alias("latency_ms"),
        "table_name", as_long(F.col("value")).alias("row_count"))


def production_document_count(spark: SparkSession, root: str) -> DataFrame:
    """Production document count per case: the explicit database count when it is a non-null
    integer, else the sum of the collections' counts (missing or null count 0)."""
    files = case_files(spark, root, "sizing_inputs")
    v = F.try_parse_json("content")
    parsed = files.select("case_name", v.alias("v")).filter(is_object(F.col("v")))
    explicit = vget(F.col("v"), "$.databaseProductionDocumentCount")
    colls = F.map_values(F.coalesce(as_map(vget(F.col("v"), "$.collections")), F.create_map().cast("map<string,variant>")))
    summed = F.aggregate(colls, F.lit(0).cast("long"), lambda acc, c: acc + F.coalesce(
        F.try_variant_get(c, "$.productionDocumentCount", "bigint"), F.lit(0).cast("long")))
    use_explicit = is_integer(explicit)
    return parsed.select(
        "case_name", F.when(use_explicit, as_long(explicit)).otherwise(summed).cast("long").alias("production_count"),
        F.when(use_explicit, F.lit("explicit")).otherwise(F.lit("summed")).alias("source"))


def sizing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """(case_name, v) of every sizing-inputs file that is a JSON object."""
    files = case_files(spark, root, "sizing_inputs")
    return files.select("case_name", F.try_parse_json("content").alias("v")).filter(is_object(F.col("v")))


def case_collections(spark: SparkSession, root: str) -> DataFrame:
    """(case_name, collection, anchor_table, disposition) of every collection in the sizing inputs."""
    colls = sizing_inputs(spark, root).select("case_name", F.explode(as_map(vget(F.col("v"), "$.collections"))).alias("collection", "c"))
    return colls.select("case_name", "collection", F.try_variant_get("c", "$.anchorTable", "string").alias("anchor_table"),
                        F.try_variant_get("c", "$.disposition", "string").alias("disposition"))


def case_model(spark: SparkSession, root: str) -> DataFrame:
    """Each table of a case's model with its collection and disposition, from the sizing inputs:
    anchors and separate collections by their anchor table, embedded tables by their host."""
    anchors = case_collections(spark, root).select(
        "case_name", F.col("anchor_table").alias("table_name"), "collection", "disposition",
        F.lit(None).cast("string").alias("parent_table"))
    return anchors.filter(F.col("table_name").isNotNull()).unionByName(embedded_tables(spark, root))


def embedded_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that a case's model embeds, with the collection that holds them."""
    parsed = sizing_inputs(spark, root)
    emb = parsed.select("case_name", F.explode(as_map(vget(F.col("v"), "$.embedded"))).alias("table_name", "e"))
    return emb.select(
        "case_name", "table_name", F.try_variant_get("e", "$.embeddedInCollection", "string").alias("collection"),
        F.lit("embedded").alias("disposition"), F.try_variant_get("e", "$.parentTable", "string").alias("parent_table"))


TABLE_PATTERN = r"(?is)CREATE\s+TABLE\s+([A-Za-z0-9_]+)"
FOREIGN_KEY_PATTERN = r"(?is)FOREIGN\s+KEY\s*\(([^)]*)\)\s*REFERENCES\s+([A-Za-z0-9_]+)"


def foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """(case, table, parent table, key fields) of every FOREIGN KEY declared in the DDL."""
    p = ix.ddl_pieces(case_files(spark, root, "ddl").select("case_name", "content"))
    t = p.filter(F.col("piece").rlike(TABLE_PATTERN) & F.col("piece").rlike(FOREIGN_KEY_PATTERN))
    return t.select(
        "case_name", F.regexp_extract("piece", TABLE_PATTERN, 1).alias("table_name"),
        F.regexp_extract("piece", FOREIGN_KEY_PATTERN, 2).alias("references"),
        F.transform(F.split(F.regexp_extract("piece", FOREIGN_KEY_PATTERN, 1), ","),
                    lambda c: F.trim(c)).alias("fk_fields"))


def retarget_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Move the relational indexes of each case onto its document model.

    An index of an anchor or separate table stays on that table's collection (``kept``).  An index
    of an embedded table moves to the host collection: when it is led by the foreign key to the
    parent it is served by the parent document itself (``subsumed``); otherwise its fields become
    array paths ``<table>s.<field>`` (``array_path``).  Tables outside the model are ``unmapped``.
    """
    idx = extract_indexes(spark, root).select("case_name", "index_name", F.upper("collection").alias("_t"), "fields")
    model = case_model(spark, root).select("case_name", F.upper("table_name").alias("_t"), F.col("collection").alias("target"),
                                           "disposition")
    fks = foreign_keys(spark, root).select("case_name", F.upper("table_name").alias("_t"), "fk_fields")
    j = idx.join(model, ["case_name", "_t"], "left").join(fks, ["case_name", "_t"], "left")
    led_by_parent = F.coalesce(
        (F.size("fk_fields") > 0) & (F.slice("fields", 1, F.size("fk_fields")) == F.col("fk_fields")), F.lit(False))
    action = (F.when(F.col("disposition").isNull(), F.lit("unmapped"))
              .when(F.col("disposition") != "embedded", F.lit("kept"))
              .when(led_by_parent, F.lit("subsumed")).otherwise(F.lit("array_path")))
    path_prefix = F.concat(F.lower("_t"), F.lit("s."))
    fields = F.when(action == "array_path", F.transform("fields", lambda f: F.concat(path_prefix, f))).otherwise(F.col("fields"))
    return j.select("case_name", "index_name", F.col("_t").alias("table_name"),
                    F.coalesce(F.col("target"), F.lower("_t")).alias("collection"), fields.alias("fields"),
                    action.alias("action"))


def check_access_paths(spark: SparkSession, root: str) -> DataFrame:
    """For every legacy index, the document indexes that still serve its lookups.

    On its table's own collection an index serves a lookup when it begins with the same fields.  The rows of an
    embedded table come with their document, so there the first field is enough: as an array path, or as the parent's
    key in a unique index.
    """
    legacy = extract_indexes(spark, root)
    own = case_collections(spark, root).groupBy("case_name", F.lower("anchor_table").alias("table")).agg(F.min("collection").alias("own"))
    host = embedded_tables(spark, root).groupBy("case_name", F.lower("table_name").alias("table")).agg(F.min("collection").alias("host"))
    indexes = well_formed_specs(spark, root).groupBy("case_name", F.col("collection").alias("target")).agg(
        F.collect_set(F.struct("name", "fields", "unique")).alias("indexes"))
    placed = legacy.withColumn("table", F.col("collection")).join(own, ["case_name", "table"], "left").join(
        host, ["case_name", "table"], "left").withColumn("target", F.coalesce("own", "host"))

    def serves(index: Column) -> Column:
        fields, first = F.col("fields"), F.get(index["fields"], F.lit(0))
        by_path = (F.regexp_replace(first, r"(?s)^.*\.", "") == F.get(fields, F.lit(0))) & (first.contains(".") | index["unique"])
        return F.when(F.col("own").isNotNull(), F.slice(index["fields"], 1, F.size(fields)) == fields).otherwise(by_path)

    served = F.coalesce(F.array_sort(F.array_distinct(F.transform(F.filter("indexes", serves), lambda i: i["name"]))),
                        F.array().cast("array<string>"))
    found = placed.join(indexes, ["case_name", "target"], "left").withColumn("served_by", served)
    status = F.when(F.col("target").isNull(), "no target").when(F.size("served_by") > 0, "served").otherwise("lost")
    return found.select("case_name", "path", "ordinal", "index_name", "target", "served_by", status.alias("status"))


def source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each case's source tables with primary key and columns; of several definitions the newest one counts."""
    files = case_files(spark, root, "ddl").select("case_name", "modified_at", "path", tables_of("content").alias("tables"))
    found = files.select("case_name", "modified_at", "path", F.posexplode("tables").alias("place", "t"))
    return found.groupBy("case_name", F.lower("t.table_name").alias("table")).agg(
        F.max_by("t", F.struct("modified_at", "path", "place")).alias("t")).select("case_name", "table", "t.*")


# Field types of the document model by the first word of a source column's type.
FIELD_TYPES = {
    "CHAR": "string", "VARCHAR": "string", "TEXT": "string", "INT": "int", "BIGINT": "long", "DECIMAL": "decimal",
    "DATE": "date", "TIMESTAMP": "date", "BOOLEAN": "bool",
}


def map_source_columns(spark: SparkSession, root: str) -> DataFrame:
    """For every column of every case's source schema, the collection, field and type that it becomes.

    A table goes to the collection that it anchors, else to the one that embeds it.  An embedded row lies inside its
    parent's document, so columns that repeat the parent's primary key need no field.
    """
    tables = source_tables(spark, root)
    own = case_collections(spark, root).groupBy("case_name", F.lower("anchor_table").alias("table")).agg(F.min("collection").alias("own"))
    host = embedded_tables(spark, root).groupBy("case_name", F.lower("table_name").alias("table")).agg(
        F.min(F.struct("collection", F.lower("parent_table").alias("parent"))).alias("host"))
    placed = tables.join(own, ["case_name", "table"], "left").join(host, ["case_name", "table"], "left").withColumn(
        "parent", F.when(F.col("own").isNull(), F.col("host.parent")))
    parents = tables.select("case_name", F.col("table").alias("parent"), F.transform("primary_key", F.lower).alias("parent_key"))
    columns = placed.join(parents, ["case_name", "parent"], "left").select(
        "case_name", "table_name", F.coalesce("own", "host.collection").alias("collection"), F.col("own").isNull().alias("inside"),
        "parent_key", F.inline("columns"))
    held_by_parent = F.coalesce(F.array_contains("parent_key", F.lower("column_name")), F.lit(False))
    placed_somewhere = F.col("collection").isNotNull()
    field_type = F.create_map(*[F.lit(part) for pair in FIELD_TYPES.items() for part in pair])[F.substring_index("column_type", "(", 1)]
    return columns.select(
        "case_name", "table_name", "column_name", "column_type", "required", "collection",
        F.when(placed_somewhere, F.col("inside")).alias("embedded"),
        F.when(placed_somewhere & ~held_by_parent, F.col("column_name")).alias("field"), field_type.alias("field_type"))


def nest_case_tables(spark: SparkSession, root: str, case_name: str, tables: dict[str, DataFrame],
                     latest: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Documents of every collection of one case, nested to any depth as the case's own model says.

    ``tables`` holds the extracts by lower-case name.  The driver reads the model only: one row per table of the case.
    """
    def of_case(rows: DataFrame) -> list:
        return rows.filter(F.col("case_name") == case_name).collect()

    anchors = {r.collection: r.anchor_table.lower() for r in of_case(case_collections(spark, root)) if r.anchor_table}
    parents = {r.table_name.lower(): r.parent_table.lower() for r in of_case(embedded_tables(spark, root))}
    columns, keys = {}, {}
    for r in of_case(source_tables(spark, root)):
        columns[r.table] = [c.column_name.lower() for c in r["columns"]]
        keys[r.table] = [c.lower() for c in r.primary_key]
    return apply_model(tables, plan_nesting(anchors, parents, columns, keys, latest))


def reconcile_case_model(spark: SparkSession, root: str) -> DataFrame:
    """Every source table of a case with its declared row count, what the document model uses for it, and what is wrong.

    An embedded table is compared by its rows per parent row, every other one by its count.
    """
    files = read_table(spark, root, "case_files").filter(F.col("kind").isin("intake", "sizing_inputs"))
    files = files.filter(is_object(F.try_parse_json("content")))
    newest = files.groupBy("case_name").pivot("kind", ["intake", "sizing_inputs"]).agg(
        F.max_by("content", F.struct("modified_at", "path"))).dropna(subset=["intake", "sizing_inputs"])

    def entries(file: str, part: str) -> Column:
        found = as_map(vget(F.try_parse_json(file), f"$.{part}"))
        return F.coalesce(F.map_entries(found), F.array().cast("array<struct<key:string,value:variant>>"))

    def number(value: Column) -> Column:
        return F.when(is_number(value), F.try_variant_get(value, "$", "double"))

    cases = newest.select(
        "case_name",
        F.transform(entries("intake", "productionRowCounts"), lambda e: F.struct(
            e["key"].alias("table"), as_long(e["value"]).alias("rows"))).alias("declared"),
        F.array_sort(F.transform(entries("sizing_inputs", "collections"), lambda e: F.struct(
            e["key"].alias("name"), as_text(vget(e["value"], "$.anchorTable")).alias("table"),
            as_text(vget(e["value"], "$.disposition")).alias("placement"),
            number(vget(e["value"], "$.productionDocumentCount")).alias("modelled")))).alias("collections"),
        F.transform(entries("sizing_inputs", "embedded"), lambda e: F.struct(
            e["key"].alias("table"), as_text(vget(e["value"], "$.parentTable")).alias("parent"),
            number(vget(e["value"], "$.avgCardinality")).alias("modelled"))).alias("embedded"))
    tables = cases.select("*", F.explode(F.array_distinct(F.concat("declared.table", "collections.table", "embedded.table"))).alias("table_name"))

    def one(part: str, name: Column) -> Column:
        return F.get(F.filter(part, lambda e: e["table"] == name), F.lit(0))

    rows = tables.filter(F.col("table_name").isNotNull()).select(
        "case_name", "table_name", "declared", one("declared", F.col("table_name"))["rows"].cast("double").alias("rows"),
        one("embedded", F.col("table_name")).alias("e"), one("collections", F.col("table_name")).alias("c"))
    parents = one("declared", F.col("e.parent"))["rows"]
    rows = rows.select(
        "case_name", "table_name",
        F.when(F.col("e").isNotNull(), "embedded").otherwise(F.col("c.placement")).alias("placement"),
        F.when(F.col("e").isNull(), F.col("rows")).when(parents > 0, F.col("rows") / parents).alias("expected"),
        F.when(F.col("e").isNotNull(), F.col("e.modelled")).otherwise(F.col("c.modelled")).alias("modelled"))
    issue = (F.when(F.col("placement").isNull(), "not modelled").when(F.col("expected").isNull(), "not declared")
             .when(F.col("modelled").isNull(), "no figure").when(F.abs(F.col("expected") - F.col("modelled")) > 0.0001, "differs"))
    return rows.withColumn("issue", issue)


# Production document counts stated in SQL over the case files: an integer
# databaseProductionDocumentCount wins, else the integer productionDocumentCount of each collection
# is summed (anything else counts 0).
PRODUCTION_DOCUMENT_COUNT_SQL = """
WITH f AS (SELECT row_number() OVER () AS rid, case_name, content FROM case_files WHERE kind = 'sizing_inputs' AND json_valid(content)
             AND json_type(content) = 'OBJECT'),
x AS (SELECT rid, case_name, content,
             CASE WHEN json_type(content, '$.databaseProductionDocumentCount') IN ('BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(content, '$.databaseProductionDocumentCount') AS BIGINT) END AS explicit
      FROM f),
c AS (SELECT rid, unnest(json_keys(content, '$.collections')) AS k, content FROM x
      WHERE explicit IS NULL AND json_type(content, '$.collections') = 'OBJECT'),
s AS (SELECT rid, sum(CASE WHEN json_type(json_extract(content, '$.collections'), '$."' || k || '".productionDocumentCount') IN ('BIGINT', 'UBIGINT')
                                 THEN CAST(json_extract(json_extract(content, '$.collections'), '$."' || k || '".productionDocumentCount') AS BIGINT)
                                 ELSE 0 END) AS summed
      FROM c GROUP BY rid)
SELECT x.case_name, CAST(coalesce(x.explicit, s.summed, 0) AS BIGINT) AS production_count,
       CASE WHEN x.explicit IS NOT NULL THEN 'explicit' ELSE 'summed' END AS source
FROM x LEFT JOIN s ON x.rid = s.rid
"""

# The intake catalog stated in SQL over the case files: one row per productionRowCounts entry of
# each intake object, integer counts kept, the database named from the use case.
CASE_CATALOG_SQL = """
WITH f AS (SELECT case_name, content FROM case_files WHERE kind = 'intake' AND json_valid(content)
             AND json_type(content) = 'OBJECT' AND json_type(content, '$.productionRowCounts') = 'OBJECT'),
x AS (SELECT case_name, content,
             CASE WHEN json_type(content, '$.useCaseName') = 'VARCHAR' THEN json_extract_string(content, '$.useCaseName') END AS use_case_name,
             CASE WHEN json_type(content, '$.queryLatencySlaMs') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN CAST(json_extract(content, '$.queryLatencySlaMs') AS DOUBLE) END AS latency_ms,
             unnest(json_keys(content, '$.productionRowCounts')) AS table_name
      FROM f),
y AS (SELECT *, json_extract(json_extract(content, '$.productionRowCounts'), '$."' || table_name || '"') AS v FROM x)
SELECT case_name, use_case_name,
       CASE WHEN use_case_name IS NOT NULL
            THEN 'sizing_' || trim(regexp_replace(lower(use_case_name), '[^a-z0-9]+', '_', 'g'), '_') END AS database,
       latency_ms, table_name,
       CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN CAST(v AS BIGINT) END AS row_count
FROM y
"""
