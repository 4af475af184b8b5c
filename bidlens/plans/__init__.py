"""Whole jobs: the bidder feature table, its checks, and the upload refresh."""
