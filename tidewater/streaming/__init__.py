"""Incremental versions of the jobs, fed by Structured Streaming.

Every job reads its raw table(s) as a stream with the declared schema, keeps its
progress in a checkpoint folder next to its output, and applies each micro-batch
with ``foreachBatch`` to a ``SnapshotTable`` keyed by the micro-batch id. A
restarted job resumes from saved progress; a micro-batch replayed after a
failure recomputes the same version, so no row is lost or applied twice.
"""
