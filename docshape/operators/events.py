"""Event-feed operators (batch forms): typed ingest of raw JSON lines, the live view's recent
events, text segments, change notifications, settled storage statistics, stage progress and
hourly counts.  The streaming forms in ``docshape.streaming`` produce the same results."""

from __future__ import annotations

import sys

import json
from decimal import Decimal, ROUND_HALF_EVEN

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshape.functions.text import collection_name
from docshape.operators.asof import asof_latest

# Python workers receive this module's functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ids given to events whose line carries none start with this prefix.
GENERATED_ID_PREFIX = "gen:"
# Keys of an event line that are columns of their own rather than payload.
ENVELOPE_KEYS = ("type", "ts", "id")

# Epoch seconds of the years 1 and 10000, between which timestamps lie.
FIRST_SECOND, END_SECOND = -62_135_596_800, 253_402_300_800

PARSED_LINE = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("type", T.StringType()),
    T.StructField("ts_micros", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("case", T.StringType()), T.StructField("payload", T.StringType()),
])


def _text(v) -> str | None:
    if v is None:
        return None
    return _encodable(v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False))


def _micros(ts) -> int | None:
    """Microseconds of an epoch time in seconds; null unless it is a number within the years 1 to 9999."""
    if isinstance(ts, bool) or not isinstance(ts, (int, float)) or not FIRST_SECOND <= ts < END_SECOND:
        return None
    return int((Decimal(repr(ts)) * 1_000_000).to_integral_value(ROUND_HALF_EVEN))


def _no_constant(name: str) -> None:
    """NaN and infinities are not JSON."""
    raise ValueError(name)


def _encodable(text: str) -> str:
    """The text with lone surrogates, which UTF-8 cannot hold, as the escapes they came from."""
    return text.encode("utf-8", "backslashreplace").decode()


def parse_line(line: str | None) -> tuple:
    """(ok, type, ts micros, id, case, payload) of one raw line; ``ok`` is false unless the line is
    a JSON object with a non-empty string ``type``.  The payload keeps the line's key order."""
    try:
        obj = json.loads(line, parse_constant=_no_constant) if line is not None else None
    except (ValueError, RecursionError):
        obj = None
    if not isinstance(obj, dict) or not isinstance(obj.get("type"), str) or obj["type"] == "":
        return (False, None, None, None, None, None)
    payload = {k: v for k, v in obj.items() if k not in ENVELOPE_KEYS}
    return (True, _encodable(obj["type"]), _micros(obj.get("ts")), _text(obj.get("id")), _text(payload.get("case")),
            _encodable(json.dumps(payload, separators=(",", ":"), ensure_ascii=False)))


@F.pandas_udf(PARSED_LINE)
def parse_lines(lines: pd.Series) -> pd.DataFrame:
    """Arrow-batched parse of raw event lines; key order of the payload is the line's own, which
    Spark's JSON and VARIANT functions do not keep."""
    rows = [parse_line(x) for x in lines]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED_LINE.fields]).astype(
        {"ts_micros": "Int64", "ok": "boolean"})


def with_row_ref(raw: DataFrame) -> DataFrame:
    """Attach a stable reference to each raw row (its file and row position) for generated ids."""
    return raw.withColumn("_row_ref", F.concat_ws(":", F.substring(F.sha2(F.col("_metadata.file_path"), 256), 1, 16),
                                                  F.col("_metadata.row_index").cast("string")))


def parse_events(raw: DataFrame) -> DataFrame:
    """Raw rows (received_at, line, _row_ref) with their parse; ``ok`` separates typed events from
    lines to quarantine."""
    return raw.select("received_at", "line", "_row_ref", parse_lines(F.col("line")).alias("p"))


def typed_events(parsed: DataFrame) -> DataFrame:
    """Typed events from parsed rows: ts from the line (else arrival time), id from the line (else a
    generated one unique across the output), case and payload."""
    ok = parsed.filter(F.col("p.ok"))
    ts = F.coalesce(F.timestamp_micros(F.col("p.ts_micros")), F.col("received_at"))
    ident = F.coalesce(F.col("p.id"), F.concat(F.lit(GENERATED_ID_PREFIX), F.col("_row_ref")))
    return ok.select("received_at", F.col("p.type").alias("type"), ts.alias("ts"), ident.alias("id"),
                     F.col("p.case").alias("case"), F.col("p.payload").alias("payload"))


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("p.ok")).select("received_at", "line")


def ingest_events(raw: DataFrame) -> DataFrame:
    return typed_events(parse_events(raw))


def has_real_id(events: DataFrame) -> Column:
    return ~F.col("id").startswith(GENERATED_ID_PREFIX)


# ---------------------------------------------------------------------------------------------


def recent_events(events: DataFrame, n: int = 500) -> DataFrame:
    """The last ``n`` events per case by (received_at, id, payload), replayed oldest first.  The
    rank filter runs as a per-case partial limit before the shuffle, so a busy case sends at most
    ``n`` rows per task."""
    ev = events.filter(F.col("case").isNotNull())
    newest = Window.partitionBy("case").orderBy(F.col("received_at").desc(), F.col("id").desc(), F.col("payload").desc())
    kept = ev.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= n)
    oldest = Window.partitionBy("case").orderBy("received_at", "id", "payload")
    return kept.select("case", F.row_number().over(oldest).cast("int").alias("position"), "received_at", "type", "id")


def coalesce_text_runs(events: DataFrame) -> DataFrame:
    """Segments of consecutive non-empty ``assistant_text`` fragments per run; any other event of
    the run closes the open segment.  Empty fragments add no text and never break a segment, but its
    times are those of its first and last fragment, empty or not; segments without text are left out."""
    run_id = F.get_json_object("payload", "$.run_id")
    text = F.get_json_object("payload", "$.text")
    is_text = F.col("type") == "assistant_text"
    ev = events.select(run_id.alias("run_id"), "received_at", "id", "type", text.alias("text")).filter(F.col("run_id").isNotNull())
    w = Window.partitionBy("run_id").orderBy("received_at", "id")
    ev = ev.withColumn("_t", is_text)
    start = F.col("_t") & ~F.coalesce(F.lag("_t").over(w), F.lit(False))
    ev = ev.withColumn("_part", F.sum(start.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    has_text = F.col("text") != ""
    parts = F.sort_array(F.collect_list(F.when(has_text, F.struct("received_at", "id", "text"))))
    segments = ev.filter(F.col("_t")).groupBy("run_id", "_part").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
        F.count_if(has_text).cast("int").alias("fragments"),
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at")).filter(F.col("fragments") > 0)
    number = F.row_number().over(Window.partitionBy("run_id").orderBy("_part"))
    return segments.select("run_id", number.cast("int").alias("segment"), "text", "fragments", "started_at", "ended_at")


def approval_changes(events: DataFrame) -> DataFrame:
    """Approval notifications: an event is emitted when its status differs (null-safe) from the
    previous event of the case, which is the last emitted status, so A, B, A emits three."""
    ev = events.filter((F.col("type") == "approval_changed") & F.col("case").isNotNull()).select(
        "case", "received_at", "id", F.get_json_object("payload", "$.status").alias("status"))
    w = Window.partitionBy("case").orderBy("received_at", "id")
    marked = ev.withColumn("_prev", F.lag("status").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    emitted = marked.filter(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col("status")))
    return emitted.select("case", F.row_number().over(w).cast("int").alias("ordinal"), "status", "received_at")


DB_STATS = T.StructType([
    T.StructField("case", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("poll", T.IntegerType()), T.StructField("objects", T.LongType()),
    T.StructField("dataSize", T.LongType()), T.StructField("storageSize", T.LongType()),
    T.StructField("indexSize", T.LongType()),
    T.StructField("collections", T.ArrayType(T.StructType([
        T.StructField("ns", T.StringType()), T.StructField("count", T.LongType()),
        T.StructField("size", T.LongType()), T.StructField("storageSize", T.LongType()),
        T.StructField("totalIndexSize", T.LongType())]))),
])


def user_collections(colls: Column) -> Column:
    return F.filter(F.coalesce(colls, F.array().cast(DB_STATS["collections"].dataType)),
                    lambda c: ~collection_name(c["ns"]).startswith("system."))


def db_stats_events(events: DataFrame) -> DataFrame:
    """db_stats polls with a real id, their payload typed; a poll delivered again counts once, as it first arrived.
    A stream gives every delivery, since only the state of its consumer can tell which came first."""
    ev = events.filter((F.col("type") == "db_stats") & has_real_id(events))
    if not ev.isStreaming:
        ev = ev.groupBy("id").agg(F.min(F.struct("received_at", "payload")).alias("e")).select("id", "e.*")
    return ev.select(F.col("id").alias("event_id"), "received_at",
                     F.from_json("payload", DB_STATS).alias("s")).select("event_id", "received_at", "s.*")


def _sum_field(colls: Column, name: str) -> Column:
    return F.aggregate(colls, F.lit(0).cast("long"), lambda a, c: a + F.coalesce(c[name], F.lit(0).cast("long")))


def database_stats(events: DataFrame) -> DataFrame:
    """Per db_stats event, the user collections summed into database totals."""
    s = db_stats_events(events)
    colls = user_collections(F.col("collections"))
    objects = _sum_field(colls, "count")
    data = _sum_field(colls, "size")
    return s.select("event_id", "case", "poll", objects.alias("objects"), data.alias("dataSize"),
                    _sum_field(colls, "storageSize").alias("storageSize"),
                    _sum_field(colls, "totalIndexSize").alias("indexSize"),
                    F.when(objects == 0, F.lit(None).cast("double")).otherwise(data / objects).alias("avgObjSize"))


def poll_fingerprints(events: DataFrame, page_bytes: int = 4096, min_logical_bytes: int = 8192) -> DataFrame:
    """db_stats polls with their storage fingerprint (as JSON text) and staleness.

    The fingerprint is the database storage and index bytes with the sorted (collection, storage,
    index bytes) of user collections; a poll is stale while a non-empty collection larger than
    ``min_logical_bytes`` still reports at most one ``page_bytes`` page.
    """
    s = db_stats_events(events)
    colls = user_collections(F.col("collections"))
    fp = F.struct(F.coalesce(F.col("storageSize"), F.lit(0)), F.coalesce(F.col("indexSize"), F.lit(0)),
                  F.array_sort(F.transform(colls, lambda c: F.struct(
                      collection_name(c["ns"]), F.coalesce(c["storageSize"], F.lit(0)),
                      F.coalesce(c["totalIndexSize"], F.lit(0))))))
    stale = F.exists(colls, lambda c: (F.coalesce(c["count"], F.lit(0)) > 0)
                     & (F.coalesce(c["size"], F.lit(0)) > min_logical_bytes)
                     & (F.coalesce(c["storageSize"], F.lit(0)) <= page_bytes))
    return s.select("case", "event_id", "received_at", "poll", "storageSize", "indexSize",
                    F.to_json(fp).alias("fingerprint"), stale.alias("stale"))


def settled_stats(events: DataFrame, stable_polls: int = 2) -> DataFrame:
    """Per case, the first poll whose fingerprint matched its predecessor on ``stable_polls``
    consecutive non-stale polls (polls ordered by number, then arrival), else the case's last poll
    with ``settled`` false."""
    s = poll_fingerprints(events)
    w = Window.partitionBy("case").orderBy("poll", "received_at", "event_id")
    s = s.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_match", ~F.col("stale") & F.coalesce(F.lag("fingerprint").over(w) == F.col("fingerprint"), F.lit(False)))
    # The counter reaches stable_polls exactly where the last stable_polls polls all matched.
    window = w.rowsBetween(-(stable_polls - 1), 0)
    s = s.withColumn("_settles", (F.min(F.col("_match").cast("int")).over(window) == 1)
                     & (F.count(F.lit(1)).over(window) == stable_polls))
    per_case = s.groupBy("case").agg(
        F.min_by(F.struct("event_id", "poll", "storageSize", "indexSize"),
                 F.when(F.col("_settles"), F.col("_rank"))).alias("_first"),
        F.max_by(F.struct("event_id", "poll", "storageSize", "indexSize"), "_rank").alias("_last"))
    chosen = F.coalesce(F.col("_first"), F.col("_last"))
    return per_case.select("case", chosen["event_id"].alias("event_id"), chosen["poll"].alias("poll"),
                           F.col("_first").isNotNull().alias("settled"),
                           chosen["storageSize"].alias("storageSize"), chosen["indexSize"].alias("indexSize"))


def agent_runs(events: DataFrame) -> DataFrame:
    """One row per run, assembled from its events in any order: start, end and outcome, tool use and text.

    A run without an end is ``running``, which marks a stuck one once the feed has ended.  The case is that of the
    sessions of the agent that started or finished the run.  ``events`` holds each delivered line once."""
    part = {name: F.get_json_object("payload", f"$.{name}") for name in ("run_id", "agent_id", "status", "tool", "text")}
    ev = events.select("type", "ts", "case", *[c.alias(n) for n, c in part.items()])
    bounds = F.col("type").isin("run_started", "run_finished")
    runs = ev.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.min(F.when(F.col("type") == "run_started", F.col("ts"))).alias("started_at"),
        F.max(F.when(F.col("type") == "run_finished", F.struct("ts", "status"))).alias("end"),
        F.min(F.when(bounds, F.col("agent_id"))).alias("agent_id"),
        F.count_if(F.col("type") == "tool_activity").alias("tool_calls"),
        F.array_sort(F.collect_set(F.when(F.col("type") == "tool_activity", F.col("tool")))).alias("tools"),
        F.coalesce(F.sum(F.when(F.col("type") == "assistant_text", F.char_length("text"))), F.lit(0)).alias("text_chars"))
    sessions = ev.filter(F.col("type") == "session_started").groupBy("agent_id").agg(F.min("case").alias("case"))
    micros = F.unix_micros("end.ts") - F.unix_micros("started_at")
    return runs.join(sessions, "agent_id", "left").select(
        "run_id", "case", "agent_id", "started_at", F.col("end.ts").alias("finished_at"),
        F.when(F.col("end").isNull(), F.lit("running")).otherwise(F.col("end.status")).alias("status"),
        (micros / 1_000_000).alias("seconds"), "tool_calls", "tools", "text_chars")


def latest_approvals(events: DataFrame) -> DataFrame:
    """(case, approval_status): the lower-cased status of each case's approval event with the latest ts, ties to the
    greatest status."""
    ev = events.filter((F.col("type") == "approval_changed") & F.col("case").isNotNull())
    newest = F.max(F.struct("ts", F.get_json_object("payload", "$.status").alias("status")))
    return ev.groupBy("case").agg(F.lower(newest["status"]).alias("approval_status"))


def events_per_type_window(events: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Counts per type in whole UTC hours of event time; ``late`` counts rows that arrived more
    than ``late_after_seconds`` after their ts.  A late event still counts in its own hour."""
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return events.groupBy(hour.alias("window_start"), "type").agg(
        F.count(F.lit(1)).cast("long").alias("events"), F.count_if(late).cast("long").alias("late"))


# Steps of the sizing pipeline, in order.
PIPELINE_STEPS = ["start_db", "seed", "indexes", "count", "measure", "report"]


def stage_progress(events: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Per case and pipeline step: ``done`` when a step event reported ok, ``active`` for the first
    step not done, ``pending`` after it; a later step can be done early.  Step events carry no case,
    so each is assigned to the case of the latest earlier event that names one (an as-of lookup on
    arrival time; of events that arrived together, the one with the greatest id counts)."""
    steps = steps or PIPELINE_STEPS
    step_ev = events.filter(F.col("type") == "pipeline_step").select(
        "received_at", "id", F.get_json_object("payload", "$.step").alias("step"),
        F.get_json_object("payload", "$.status").alias("status"))
    cased = events.filter(F.col("case").isNotNull()).select("received_at", "id", "case")
    labelled = asof_latest(step_ev, cased, "received_at", "received_at", ["case"], "_c", ties=["id"]).select(
        F.col("_c.case").alias("case"), "step", "status", "received_at", "id").filter(F.col("case").isNotNull())
    per = labelled.groupBy("case", "step").agg(
        F.bool_or(F.col("status") == "ok").alias("_done"),
        F.max_by("status", F.struct("received_at", "id")).alias("last_status"))
    grid = labelled.select("case").distinct().select(
        "case", F.posexplode(F.array(*[F.lit(x) for x in steps])).alias("position", "step"))
    grid = grid.withColumn("position", (F.col("position") + 1).cast("int"))
    g = grid.join(per, ["case", "step"], "left").withColumn("_done", F.coalesce(F.col("_done"), F.lit(False)))
    first_open = F.min(F.when(~F.col("_done"), F.col("position"))).over(Window.partitionBy("case"))
    status = (F.when(F.col("_done"), F.lit("done")).when(F.col("position") == first_open, F.lit("active"))
              .otherwise(F.lit("pending")))
    return g.select("case", "position", "step", status.alias("status"), "last_status")
