-- uses:
SELECT file_path, line_no, CASE WHEN len(string_split(line, chr(9))) < 10 THEN 'short' ELSE 'mismatch' END AS reason
FROM staged_files
WHERE len(string_split(line, chr(9))) < 10
   OR split_part(line, chr(9), 1) <> md5(substr(line, strpos(line, chr(9)) + 1))
