"""Structured Streaming versions of the jobs.

The feed is ingested once by a stateful query into a table partitioned by outcome (accepted or
rejected); the flow and alert queries read the accepted part of that table as their own
streams. Every query keeps its progress and state in a checkpoint, and every sink is either a
file sink (exactly-once through its metadata log) or a ``foreachBatch`` writer that overwrites
the folder of its own batch id, so a replayed batch replaces rather than repeats its output.
"""
