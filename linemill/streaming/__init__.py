"""Structured Streaming versions of the jobs.

Streams read a table's files with a fixed schema, keep running state in
Spark's state store (checkpointed, so a restart resumes exactly where it
stopped) and publish results into merge-on-read tables: each micro-batch
writes the rows it changed into its own ``batch=N`` folder, replaced as a
whole if the batch is replayed, and readers resolve the newest row per
key.  Appending answers uses Spark's file sink, whose commit log makes
output exactly-once.
"""

__all__ = [
]
