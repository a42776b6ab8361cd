"""Structured Streaming jobs for the feeds and operational data.

Each job is a :class:`~gavelworks.streaming.job.StreamJob` that can monitor an input directory. A
companion function taking ``(spark, data_dir)`` replays a stored table through the job.
"""
