"""Continuous jobs built on Structured Streaming.

Each job reads an append-only log as a stream and applies every micro-batch
with ``foreachBatch``.  Outputs are written per batch id (overwritten when a
batch is replayed), and state is kept as versioned tables, so a restart from
the checkpoint neither loses nor repeats work.
"""
