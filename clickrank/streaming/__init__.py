"""Structured Streaming versions of the reports and the store upkeep.

Every stream keeps its progress and state in a checkpoint folder and writes
its results through ``foreachBatch`` into versioned tables
(:mod:`clickrank.streaming.tables`): a batch becomes visible only once fully
written, and a batch replayed after a restart is recognised by its id and
not applied twice.
"""
