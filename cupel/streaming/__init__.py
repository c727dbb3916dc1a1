"""Incremental stages, each fed by a Structured Streaming query or by batch loads."""
