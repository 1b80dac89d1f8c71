"""Structured Streaming jobs that keep marts current as source rows arrive.

Each job reads a streaming DataFrame (for example Parquet files landing in a
folder), keeps its progress and state in a checkpoint folder, and writes to
a sink that tolerates a replayed micro-batch, so a restart from the
checkpoint neither loses nor double-counts rows.
"""
