-- uses: feed_distinct posts_all
SELECT screen_name, p['lang'] AS lang, p['time_zone'] AS time_zone, p['followers_count'] AS followers_count,
  p['friends_count'] AS friends_count, last_seen, posts
FROM (
  SELECT f."user".screen_name AS screen_name,
    arg_max({'lang': f."user".lang, 'time_zone': f."user".time_zone,
             'followers_count': f."user".followers_count, 'friends_count': f."user".friends_count},
            (a.event_time, a.line_id)) AS p,
    max(a.event_time) AS last_seen, count(DISTINCT a.line_id) AS posts
  FROM posts_all a JOIN feed_distinct f ON f.line_id IS NOT DISTINCT FROM a.line_id
  WHERE f."user".screen_name IS NOT NULL AND a.event_time IS NOT NULL GROUP BY f."user".screen_name
)
