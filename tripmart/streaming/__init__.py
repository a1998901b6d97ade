"""Incremental jobs on Structured Streaming.

Every stream keeps its offsets in a checkpoint folder under the lake and
writes each micro-batch idempotently (keyed by batch id or by rewriting the
touched partitions), so a stopped stream resumes without losing or
repeating input.
"""
