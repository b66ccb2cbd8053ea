-- uses: feed_distinct posts_all
WITH dated AS (
  SELECT p.day, p.user_screen_name AS name, p.profile_lang AS lang, nullif(upper(f.place.country_code), '') AS country
  FROM posts_all p JOIN feed_distinct f USING (line_id) WHERE p.day IS NOT NULL AND p.user_screen_name IS NOT NULL
), ranges AS (SELECT DISTINCT day AS last_day, unnest([1, 7, 28]) AS days FROM dated)
SELECT last_day, days,
  CASE grouping(lang, country) WHEN 0 THEN 'lang_country' WHEN 1 THEN 'lang' WHEN 2 THEN 'country' ELSE 'all' END AS "grouping",
  lang, country, count(*) AS posts, count(DISTINCT name) AS accounts_est
FROM ranges JOIN dated ON day > last_day - days AND day <= last_day
GROUP BY GROUPING SETS ((last_day, days), (last_day, days, lang), (last_day, days, country), (last_day, days, lang, country))
