"""Structured Streaming jobs over file sources (parquet landing folders).

Every job takes the landing folder, an output folder and a checkpoint
folder, runs with ``trigger(availableNow=True)`` (process what has landed,
then stop; schedule it as often as needed) and returns its result table.
Restarts resume from the checkpoint; sinks are either Spark's exactly-once
file sink or ``foreachBatch`` writers that are idempotent per batch id.
"""
