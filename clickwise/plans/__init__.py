"""Whole jobs: the batch report jobs, backfills, report readers and merges into stored tables."""
