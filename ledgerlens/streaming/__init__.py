"""Structured Streaming forms of the jobs.

Every stream reads files with a declared schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into tables partitioned
by micro-batch id (or by key with a stored batch id), so a micro-batch that is
replayed after a failure replaces its own output instead of adding to it.
"""
