"""Structured Streaming jobs: the incremental loads run as checkpointed streams.

Every job reads a folder of landed Parquet files as a stream, handles each
micro-batch with ``foreachBatch`` and writes idempotently (keyed by the batch id or
by an anti-join against what is already stored), so a restart from the checkpoint
after a crash replays at most the batch in flight without loss or duplication.
"""
