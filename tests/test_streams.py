"""Streams equal their batch forms across several micro-batches and a restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docshape.plans import feed, fulfillment
from docshape.streaming import jobs


def _split(source_root, table, dest_root, parts):
    """Cut a table into ``parts`` files in row (arrival) order."""
    rows = pq.read_table(f"{source_root}/{table}.parquet")
    per = -(-rows.num_rows // parts)
    os.makedirs(f"{dest_root}/_slices", exist_ok=True)
    paths = []
    for k in range(parts):
        path = f"{dest_root}/_slices/{table}-{k:03d}.parquet"
        pq.write_table(rows.slice(k * per, per), path)
        paths.append(path)
    return paths


def _publish(slices, dest_root, table, upto):
    target = f"{dest_root}/{table}.parquet"
    os.makedirs(target, exist_ok=True)
    for k, path in enumerate(slices[:upto]):
        dest = f"{target}/part-{k:03d}.parquet"
        if not os.path.exists(dest):
            shutil.copy(path, dest)


def _same(a, b):
    cols = a.columns
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*cols).collect()))


@pytest.mark.parametrize("name", ["recent", "text", "approval", "settled", "ingest"])
def test_feed_streams_survive_restart(spark, sf001, scratch, name):
    slices = _split(sf001, "progress_events", scratch, 4)
    out = f"{scratch}/out"
    run, batch = {
        "recent": (jobs.recent_events_stream, feed.recent_events),
        "text": (jobs.coalesce_text_runs_stream, feed.coalesce_text_runs),
        "approval": (jobs.approval_changes_stream, feed.approval_changes),
        "settled": (jobs.settled_stats_stream, feed.settled_stats),
        "ingest": (jobs.ingest_progress_events, feed.events_of),
    }[name]
    _publish(slices, scratch, "progress_events", 2)
    run(spark, scratch, out=out, max_files=1)
    _publish(slices, scratch, "progress_events", 4)
    result = run(spark, scratch, out=out, max_files=1)
    assert _same(result, batch(spark, scratch))
    assert result.count() > 0


def test_order_status_stream_with_late_rows(spark, sf001, scratch):
    slices = _split(sf001, "order_status_history", scratch, 3)
    out = f"{scratch}/out"
    _publish(slices, scratch, "order_status_history", 1)
    jobs.current_order_status_stream(spark, scratch, out=out, max_files=1)
    _publish(slices, scratch, "order_status_history", 3)
    result = jobs.current_order_status_stream(spark, scratch, out=out, max_files=1)
    assert _same(result, fulfillment.current_order_status(spark, scratch))
    assert result.filter(F.col("out_of_order") > 0).count() > 0
