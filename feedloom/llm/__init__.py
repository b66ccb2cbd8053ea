"""Operators that turn a crawled corpus into training data.

Each module holds one operator; ``jobs`` holds the named jobs over a folder of tables.
"""
