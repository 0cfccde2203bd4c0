"""Structured Streaming jobs over raw exports that keep stored tables current.

Each stream reads its raw folder with the declared schema and processes every
micro-batch in ``foreachBatch``. A batch is merged into versioned stored
tables (see ``marketscope.sources.store``) tagged with its batch id: Spark's
checkpoint replays an unfinished batch after a restart with the same id, and
a batch whose version is already committed is skipped, so no row is lost or
applied twice and the final tables do not depend on how rows were batched.
"""
