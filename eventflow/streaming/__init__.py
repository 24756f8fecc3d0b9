"""Structured Streaming jobs, stateful processors and idempotent sinks."""
