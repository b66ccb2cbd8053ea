"""feedloom: a Spark-native short-post collector and daily text indexer.

Posts landed from a live feed are filtered by author language, flattened,
dated in UTC and given a content id, then stored in a day-partitioned raw
table.  Once a day the raw table is turned into cleaned sentences and three
inverted indexes (words with parts of speech, three-word patterns and
hashtags).  Every step is a DataFrame-to-DataFrame function built from
Spark's own operators, so the same code runs in batch and in Structured
Streaming and scales with the cluster.
"""

__version__ = "0.1.0"
