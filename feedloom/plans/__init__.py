"""Composed jobs: the daily job, backfills and the named jobs over a folder of tables."""
