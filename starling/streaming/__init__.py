"""Structured Streaming jobs over the order, item and review streams.

Sources are folders that receive new files over time; every job keeps its
progress and state in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended.  Sinks are either Spark's exactly-once file
sink or ``foreachBatch`` writes keyed by the batch id (a replayed batch
overwrites its own output instead of adding to it).

Each ``run_*`` function drains what is available (``availableNow``) and
returns the result table; the same ``start_*`` query definitions run
continuously with another trigger.
"""
