-- uses: feed_distinct posts_all
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, hashtag, count(DISTINCT line_id) AS posts FROM (
  SELECT line_id, hashtag,
    make_timestamp(CAST((floor(epoch_us(event_time) / 900000000) - k) * 900000000 AS BIGINT)) AS window_start
  FROM (
    SELECT line_id, event_time, unnest(list_distinct(list_transform(
      list_filter(regexp_split_to_array(hashtags, '[ ",()*]+'), lambda x: x <> ''), lambda x: lower(x)))) AS hashtag
    FROM posts_all WHERE event_time IS NOT NULL AND hashtags IS NOT NULL
  ), (SELECT unnest([0, 1, 2, 3]) AS k)
) GROUP BY 1, 2, 3
