"""Structured Streaming versions of the bid-log jobs.

Each job reads bids (or uploads) as a stream, keeps its running state in
Spark's state store under a checkpoint folder, and writes every micro-batch's
changed rows to its own batch folder.  A replayed batch rewrites the same
folder, so a stop and restart never counts a row twice; the current result
is the latest row per key across batch folders.
"""
