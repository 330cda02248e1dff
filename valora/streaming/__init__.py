"""Structured Streaming versions of the jobs.

Sources are file streams over Parquet folders.  Sinks are exactly once:
stateless jobs append to a file sink; keyed jobs keep their state in the
streaming state store and emit updated keys to a changelog partitioned by
micro-batch id, written with dynamic partition overwrite so a replayed batch
replaces its own output.  Reading a keyed table takes each key's latest entry.
"""
