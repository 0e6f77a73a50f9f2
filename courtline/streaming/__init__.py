"""Structured Streaming versions of the ingest jobs.

Each stream lands its micro-batches idempotently (a retried batch overwrites
its own landing partition) and then recomputes only the output partitions
the batch touched, from everything landed so far.  Late rows, corrected
payloads and a quote's second side arriving in a later batch therefore give
the same final table as the batch job over the whole input.
"""
