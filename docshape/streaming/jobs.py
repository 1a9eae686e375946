"""Streaming jobs.  Each runs over what the source holds now (``availableNow``), resumes from its
checkpoint on the next run, and returns the result table it maintains."""

from __future__ import annotations

import sys

import json
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docshape.operators import events as ev
from docshape.session import new_run_dir
from docshape.sources.tables import stream_table
from docshape.streaming.runner import latest_snapshots, latest_versions, run_to_files, use_disk_backed_state

# Python workers receive this module's functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER_KEY = ["org_id", "order_id"]
EVENT_SCHEMA = "received_at timestamp, type string, ts timestamp, id string, case string, payload string"


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _ts(micros: int) -> pd.Timestamp:
    return pd.Timestamp(micros * 1000)


def event_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    raw = ev.with_row_ref(stream_table(spark, root, "progress_events", max_files))
    return ev.typed_events(ev.parse_events(raw))


# ---------------------------------------------------------------------------------------------
# Ingest


def ingest_progress_events(spark: SparkSession, root: str, out: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Stream the raw feed into typed events and a quarantine of bad lines with their raw text.

    One query parses each micro-batch once and writes both outputs from it.  Every batch writes
    its own folders (``batch=<id>``) in overwrite mode, so a batch replayed after a failure
    replaces its earlier output, and the checkpoint makes a restart resume after the last
    committed batch: nothing is lost or repeated.  Returns the typed events written so far."""
    out = out or new_run_dir(spark, "ingest_progress_events")
    parsed = ev.parse_events(ev.with_row_ref(stream_table(spark, root, "progress_events", max_files)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ev.typed_events(batch).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
            ev.bad_lines(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (parsed.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out}/_checkpoints/ingest").trigger(availableNow=True).start())
    query.awaitTermination()
    columns = [c.strip().split(" ")[0] for c in EVENT_SCHEMA.split(",")]
    try:
        return spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/events").select(*columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has run yet: the source held no files.
        return spark.createDataFrame([], EVENT_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Current order status


def late_rows(trail: Column) -> Column:
    """Rows of a trail (array of struct(seq, changed_at)) whose time is earlier than that of some
    row with a lower seq: one pass over the trail sorted by seq, carrying the latest time seen
    before the current seq."""
    ts = "timestamp"
    init = F.struct(F.lit(None).cast(ts).alias("prev"), F.lit(None).cast("long").alias("seq"),
                    F.lit(None).cast(ts).alias("cur"), F.lit(0).cast("long").alias("late"))

    def step(acc, x):
        new_seq = acc["seq"].isNull() | (x["seq"] != acc["seq"])
        prev = F.when(new_seq, F.greatest(acc["prev"], acc["cur"])).otherwise(acc["prev"])
        cur = F.when(new_seq, x["changed_at"]).otherwise(F.greatest(acc["cur"], x["changed_at"]))
        late = acc["late"] + F.coalesce((x["changed_at"] < prev).cast("long"), F.lit(0).cast("long"))
        return F.struct(prev.alias("prev"), x["seq"].alias("seq"), cur.alias("cur"), late.alias("late"))

    return F.aggregate(F.array_sort(trail), init, step, lambda acc: acc["late"])


def current_order_status_stream(spark: SparkSession, root: str, out: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Current status per order kept up to date while the trail arrives, late rows included.

    A JVM streaming aggregate whose state per order is the set of its distinct trail rows, so
    exact repeats count once without a separate de-duplication state; the best row, the number
    of distinct rows and the late rows are derived from the set.  Each micro-batch writes the
    orders it changed to its own folder (``batch=<id>``) in overwrite mode, so a replayed batch
    replaces its output; the result is the newest version per order.
    """
    out = out or new_run_dir(spark, "current_order_status_stream")
    trail = stream_table(spark, root, "order_status_history", max_files)
    agg = trail.groupBy(*ORDER_KEY).agg(F.collect_set(F.struct(
        "seq", "changed_at", "to_status", "from_status", "changed_by", "reason_code")).alias("_rows"))
    best = F.array_max(F.transform("_rows", lambda r: F.struct(
        r["seq"].alias("seq"), r["changed_at"].alias("changed_at"), r["to_status"].alias("to_status"))))
    pairs = F.transform("_rows", lambda r: F.struct(r["seq"].alias("seq"), r["changed_at"].alias("changed_at")))
    rows = agg.select(*ORDER_KEY, F.upper(F.trim(best["to_status"])).alias("current_status"),
                      best["changed_at"].alias("since"), F.size("_rows").cast("long").alias("transitions"),
                      late_rows(pairs).alias("out_of_order"))
    changes = f"{out}/changes"
    use_disk_backed_state(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{changes}/batch={batch_id}")

    query = (rows.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out}/_checkpoints/changes").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_versions(spark, changes, ORDER_KEY).drop("batch")


# ---------------------------------------------------------------------------------------------
# Recent events


RECENT_OUT = "case string, position int, received_at timestamp, type string, id string, version long"


def _recent_update(n: int):
    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept, version = (json.loads(state.get[0]), state.get[1]) if state.exists else ([], 0)
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                kept.append([_micros(r.received_at), r.id, r.payload, r.type])
        kept = sorted(kept, key=lambda e: (e[0], e[1], e[2]))[-n:]
        version += 1
        state.update((json.dumps(kept), version))
        yield pd.DataFrame([{"case": key[0], "position": i + 1, "received_at": _ts(e[0]), "type": e[3],
                             "id": e[1], "version": version} for i, e in enumerate(kept)])
    return update


def recent_events_stream(spark: SparkSession, root: str, n: int = 500, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """The last ``n`` events per case, the bounded list kept as state."""
    out = out or new_run_dir(spark, "recent_events_stream")
    events = event_stream(spark, root, max_files).filter(F.col("case").isNotNull())
    updates = events.groupBy("case").applyInPandasWithState(
        _recent_update(n), RECENT_OUT, "kept string, version long", "append", GroupStateTimeout.NoTimeout)
    run_to_files(updates, f"{out}/changes", f"{out}/_checkpoints/changes")
    return latest_snapshots(spark, f"{out}/changes", ["case"])


# ---------------------------------------------------------------------------------------------
# Text segments


SEGMENT_OUT = ("run_id string, segment int, text string, fragments int, started_at timestamp, "
               "ended_at timestamp, version long")
SEGMENT_COLUMNS = ["run_id", "segment", "text", "fragments", "started_at", "ended_at", "version"]


def _segments(events: list) -> list[dict]:
    """Segments of one run's events [received_at, id, is_text, text] in (received_at, id) order."""
    out, open_seg = [], None
    for t, _, is_text, text in sorted(events, key=lambda e: (e[0], e[1])):
        if not is_text:
            open_seg = None
            continue
        if open_seg is None:
            open_seg = {"text": "", "fragments": 0, "started": t}
            out.append(open_seg)
        open_seg["text"] += text or ""
        open_seg["fragments"] += bool(text)
        open_seg["ended"] = t
    return [{"segment": i, **seg} for i, seg in enumerate((s for s in out if s["fragments"]), 1)]


def _segment_update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    events, version = (json.loads(state.get[0]), state.get[1]) if state.exists else ([], 0)
    for pdf in pdfs:
        for r in pdf.itertuples(index=False):
            is_text = r.type == "assistant_text"
            events.append([_micros(r.received_at), r.id, is_text, r.text if is_text and not pd.isna(r.text) else None])
    version += 1
    state.update((json.dumps(events), version))
    yield pd.DataFrame([{"run_id": key[0], "segment": g["segment"], "text": g["text"], "fragments": g["fragments"],
                         "started_at": _ts(g["started"]), "ended_at": _ts(g["ended"]), "version": version}
                        for g in _segments(events)], columns=SEGMENT_COLUMNS)


def coalesce_text_runs_stream(spark: SparkSession, root: str, out: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Text segments per run built as the feed arrives.  A run's events (one agent turn) are
    its state, and each batch re-emits the run's segments as a new version,
    so events arriving out of order still give the batch segments, and a segment still open when
    the stream ends is included."""
    out = out or new_run_dir(spark, "coalesce_text_runs_stream")
    events = event_stream(spark, root, max_files).select(
        F.get_json_object("payload", "$.run_id").alias("run_id"), "received_at", "id", "type",
        F.get_json_object("payload", "$.text").alias("text")).filter(F.col("run_id").isNotNull())
    updates = events.groupBy("run_id").applyInPandasWithState(
        _segment_update, SEGMENT_OUT, "events string, version long", "append", GroupStateTimeout.NoTimeout)
    run_to_files(updates, f"{out}/changes", f"{out}/_checkpoints/changes")
    return latest_snapshots(spark, f"{out}/changes", ["run_id"])


# ---------------------------------------------------------------------------------------------
# Approval notifications


APPROVAL_OUT = "case string, ordinal int, status string, received_at timestamp, version long"
APPROVAL_COLUMNS = ["case", "ordinal", "status", "received_at", "version"]


def _approval_update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen, version = (json.loads(state.get[0]), state.get[1]) if state.exists else ([], 0)
    for pdf in pdfs:
        for r in pdf.itertuples(index=False):
            seen.append([_micros(r.received_at), r.id, None if pd.isna(r.status) else r.status])
    emitted, last, first = [], None, True
    for t, _, status in sorted(seen, key=lambda e: (e[0], e[1])):
        if first or status != last:
            emitted.append({"case": key[0], "ordinal": len(emitted) + 1, "status": status, "received_at": _ts(t)})
        first, last = False, status
    version += 1
    state.update((json.dumps(seen), version))
    yield pd.DataFrame([dict(e, version=version) for e in emitted], columns=APPROVAL_COLUMNS)


def approval_changes_stream(spark: SparkSession, root: str, out: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Approval notifications from the live feed.  A case's approval events are its state (a few
    per case), so a repeat after a different status is emitted again and late events fall into
    place; each batch re-emits the case's notifications as a new version."""
    out = out or new_run_dir(spark, "approval_changes_stream")
    events = event_stream(spark, root, max_files).filter(
        (F.col("type") == "approval_changed") & F.col("case").isNotNull()).select(
        "case", "received_at", "id", F.get_json_object("payload", "$.status").alias("status"))
    updates = events.groupBy("case").applyInPandasWithState(
        _approval_update, APPROVAL_OUT, "seen string, version long", "append", GroupStateTimeout.NoTimeout)
    run_to_files(updates, f"{out}/changes", f"{out}/_checkpoints/changes")
    return latest_snapshots(spark, f"{out}/changes", ["case"])


# ---------------------------------------------------------------------------------------------
# Settled statistics


SETTLED_OUT = ("case string, event_id string, poll int, settled boolean, storageSize long, "
               "indexSize long, version long")


def _settle(polls: list, stable_polls: int) -> tuple:
    polls = sorted(polls, key=lambda p: (p[0], p[1], p[2]))
    counter, prev = 0, None
    for p in polls:
        if not p[4] and prev is not None and p[3] == prev:
            counter += 1
            if counter >= stable_polls:
                return p, True
        else:
            counter = 0
        prev = p[3]
    return polls[-1], False


def _settled_update(stable_polls: int):
    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        polls, version = (json.loads(state.get[0]), state.get[1]) if state.exists else ([], 0)
        for pdf in pdfs:
            for r in pdf.itertuples(index=False):
                polls.append([None if pd.isna(r.poll) else int(r.poll), _micros(r.received_at), r.event_id,
                              r.fingerprint, bool(r.stale),
                              None if pd.isna(r.storageSize) else int(r.storageSize),
                              None if pd.isna(r.indexSize) else int(r.indexSize)])
        # A poll delivered again counts once, as it first arrived.
        polls = list({p[2]: p for p in sorted(polls, key=lambda p: p[1], reverse=True)}.values())
        chosen, settled = _settle([[(-1 if p[0] is None else p[0])] + p[1:] for p in polls], stable_polls)
        version += 1
        state.update((json.dumps(polls), version))
        yield pd.DataFrame([{"case": key[0], "event_id": chosen[2], "poll": None if chosen[0] == -1 else chosen[0],
                             "settled": settled, "storageSize": chosen[5], "indexSize": chosen[6],
                             "version": version}]).astype({"poll": "Int32", "storageSize": "Int64", "indexSize": "Int64"})
    return update


def settled_stats_stream(spark: SparkSession, root: str, stable_polls: int = 2, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Settled statistics per case chosen while polls arrive; one sizing run's polls are the state
    and the decision is re-made on each batch, so late polls count in poll order."""
    out = out or new_run_dir(spark, "settled_stats_stream")
    polls = ev.poll_fingerprints(event_stream(spark, root, max_files))
    updates = polls.groupBy("case").applyInPandasWithState(
        _settled_update(stable_polls), SETTLED_OUT, "polls string, version long", "append",
        GroupStateTimeout.NoTimeout)
    run_to_files(updates, f"{out}/changes", f"{out}/_checkpoints/changes")
    return latest_versions(spark, f"{out}/changes", ["case"])
