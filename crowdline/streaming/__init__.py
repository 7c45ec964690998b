"""Structured Streaming jobs over the message log and the frame table.

Stateless paths (log scan, history ingest) use the built-in exactly-once
file sink or per-batch folders.  Stateful paths (latest state, minute
statistics, minute runs, archive) use ``foreachBatch`` with their state kept
as a Parquet folder per micro-batch: a batch reads the state of the batch
before it and writes its own, so a replayed batch recomputes the same state
and overwrites the same outputs.
"""
