"""Structured Streaming versions of the running totals, ledgers and admissions.

Each stream reads its table folder file by file, keeps its state in the
query's checkpoint, and writes every micro-batch to its own ``batch_id=N``
folder with overwrite, so a replayed batch replaces its own output and a
restarted query never counts a row twice.  On in-order input the final tables
equal their batch counterparts in :mod:`opsledger.plans`.
"""
