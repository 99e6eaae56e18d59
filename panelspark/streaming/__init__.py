"""Incremental jobs on Structured Streaming: daily glucose statistics."""
