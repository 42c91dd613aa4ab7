"""Structured Streaming jobs over the request and change logs.

Every job records its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  Sinks are idempotent: either Spark's
exactly-once file sink, or ``foreachBatch`` writes that overwrite one folder per
batch id, so a replayed batch rewrites the same files and changes nothing.
"""
