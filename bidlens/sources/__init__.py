"""Readers and writers for the bid log, the rosters, uploads and vote tables."""
