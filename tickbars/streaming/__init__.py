"""Structured Streaming versions of the jobs.

Each job applies micro-batches to its tables idempotently, and Spark's checkpoint tracks which batch
comes next. Together they provide exactly-once semantics across restarts. Long-lived state is kept
in those tables rather than in the state store: rows can arrive arbitrarily late, so that state
could never be evicted.
"""
