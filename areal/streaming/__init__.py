"""Streaming jobs that incrementally update stored tables.

The `follow_` functions accept any stream; the `stream_` queries read a source table. Both resume
from their checkpoint when given the same `folder`. A query without one starts from scratch.
"""
