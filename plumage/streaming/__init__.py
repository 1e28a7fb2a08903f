"""Structured Streaming jobs: export files and profile arrivals as they land.

Every job keeps its progress in a checkpoint folder and writes through an
exactly-once path: the file sink for stateless appends, or ``foreachBatch``
writing each micro-batch to its own ``batch_id=N`` partition (overwritten on
replay) so that a restart neither loses nor repeats output.
"""
