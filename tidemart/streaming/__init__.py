"""Structured Streaming jobs that keep the facts, totals and history current as feeds land."""
