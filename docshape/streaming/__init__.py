"""Structured Streaming forms of the feed and status-trail jobs.

Each job reads its table as a file stream, keeps per-key state in ``applyInPandasWithState`` where
order matters, and writes to a Parquet file sink whose commit log, with the checkpoint, gives
exactly-once output across restarts.  Keyed state is bounded per key (the last ``n`` events of a case,
one agent run's events, one case's approval events, one sizing run's polls, one order's trail),
and each key's result is re-derived from its state on every batch, so any batch boundaries and
any arrival order give the batch result.
"""
