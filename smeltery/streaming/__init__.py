"""Structured Streaming jobs that update the layers as files arrive.

Files can arrive days late and out of order, and none may be dropped, so watermarks are not used.
History that would accumulate in a state store is persisted in tables instead. Writes are partitioned
by micro-batch ID, so a replay after a failure overwrites its own rows and creates no duplicates.
"""
