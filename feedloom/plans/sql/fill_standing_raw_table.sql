-- all rows of: ingest_posts_batch ingest_feed_stream read_staged_tsv
