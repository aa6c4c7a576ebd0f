"""Structured Streaming jobs: the feed, click-log and pair jobs on arriving lines.

Lines arrive as Parquet files in a folder.  Stateful jobs keep their aggregates in the
streaming state store (checkpointed), from which their result is read; stateless jobs
publish each batch's records.  Every batch is written to its own folder named by batch id
and replaces that folder when a batch is replayed after a failure, so output is exactly
once across restarts.
"""
