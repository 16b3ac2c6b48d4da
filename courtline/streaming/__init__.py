"""Continuous and incremental jobs: streamed cleaning, live team totals and keyed merges.

Sources are folders where raw files land; Structured Streaming tracks which
files were processed in its checkpoint, and every sink write is idempotent
per batch, so a restart neither loses nor repeats rows.
"""
