"""Continuous (Structured Streaming) and incremental (scheduled) variants of
the ETL, built on an idempotent merge of line batches into stored state."""
