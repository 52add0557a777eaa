"""Structured Streaming versions of the loads.

Every job writes through a checkpointed, exactly-once sink: file sinks for
appends, and idempotent per-batch overwrites inside ``foreachBatch`` where a
batch replaces a result. A stopped job resumes from its checkpoint without
losing or doubling rows.
"""
