"""Restartable file streams that feed keyed merges through ``foreachBatch``.

Each stream keeps only Spark's file checkpoint: which landed files were
processed.  A micro-batch can be replayed after a failure, so every write in
it is a keyed merge that changes nothing the second time.
"""
