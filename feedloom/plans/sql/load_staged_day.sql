-- uses:
SELECT nullif(f[1], '') AS post_id, nullif(f[2], '') AS screen_name, nullif(f[3], '') AS time_zone,
  TRY_CAST(nullif(f[4], '') AS INTEGER) AS followers, TRY_CAST(nullif(f[5], '') AS INTEGER) AS friends,
  CASE WHEN length(nullif(f[6], '')) < 6 THEN lpad(f[6], 6, '0') ELSE nullif(f[6], '') END AS time_of_day,
  nullif(f[7], '') AS country, nullif(f[8], '') AS hashtags, TRY_CAST(nullif(f[9], '') AS INTEGER) AS retweets,
  nullif(CASE WHEN len(f) >= 10 THEN array_to_string(f[10:], chr(9)) END, '') AS text,
  CAST(strptime(regexp_extract(file_path, 'yymmdd=([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day
FROM (SELECT file_path, string_split(line, chr(9)) AS f FROM staged_files
  WHERE regexp_extract(file_path, 'yymmdd=([0-9]{8})', 1) = (SELECT min(regexp_extract(file_path, 'yymmdd=([0-9]{8})', 1)) FROM staged_files))
