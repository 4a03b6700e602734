"""Structured Streaming jobs: incremental counts, dedup and keep-latest merges.

Every job reads a file stream, keeps its progress in a checkpoint folder and
can be stopped and restarted without losing or double-counting rows.
"""
