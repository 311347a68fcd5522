"""Streaming jobs that incrementally update tables as raw Parquet files arrive in a folder.

Each job stores its output and Spark checkpoint in one folder, and resumes from the checkpoint when
restarted on that folder. Exports can be months late, so no job uses a watermark to drop late data.
"""
