"""Readers of the landed inputs and writers of the day-partitioned tables."""
