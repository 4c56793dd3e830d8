"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

Late rows are never dropped, so results are independent of arrival order and micro-batch boundaries.
Jobs that deduplicate by ID accept a `lateness` watermark delay, which bounds their state without
affecting results. Each job checkpoints to `<output>/_checkpoint` and resumes without losing or
double-counting rows. Without `every`, a job processes the available data and returns; with a trigger
interval such as `1 minute`, it runs until stopped.
"""
