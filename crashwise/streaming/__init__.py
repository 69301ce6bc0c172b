"""Structured Streaming versions of the reports and of the correction upsert.

Every query keeps its progress and state in a checkpoint folder, so a stopped
query started again with the same folder resumes where it stopped, without
counting any line twice.  Result tables are versioned folders written by
`foreachBatch` sinks: each batch adds a version (a replayed batch adds an
identical one) and nothing earlier is replaced.
"""
