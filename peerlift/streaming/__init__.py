"""Streaming jobs that incrementally update tables as files arrive.

Late data is never dropped, since any month may be restated. State is therefore kept per business
key, never per input row. Every sink keys its writes by batch ID, so replaying a batch after a
restart is idempotent.
"""
