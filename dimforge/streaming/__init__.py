"""Structured Streaming builds that keep warehouse tables current as rows arrive.

Each stream reads a folder of Parquet files as it grows, keeps its running aggregate in Spark's
state store, records progress in a checkpoint folder, and after every micro-batch replaces a
published table with the current result. A restart resumes from the checkpoint: files already
processed are not read again, and because the aggregates are ``min``/``max``-style, a replayed
batch cannot count a row twice.
"""
