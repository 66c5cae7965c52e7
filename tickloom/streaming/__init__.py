"""Structured Streaming jobs.

Each job consists of one or more :class:`~tickloom.streaming.runner.Output` instances, run by
:func:`~tickloom.streaming.runner.run_job`. All Parquet outputs commit each batch exactly once, so a job
can safely be stopped, restarted and retried as long as its checkpoints are preserved.
"""
