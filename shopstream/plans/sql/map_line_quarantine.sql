-- map_line_quarantine: the job's result stated in SQL over the feed's tables, for tests.
SELECT drop_file, line_no, line
FROM (SELECT *, string_split(line, ',') AS f FROM map_lines)
WHERE line <> 'productid,categoryid' AND line <> ''
  AND (len(f) < 2 OR f[1] = '' OR f[2] = '')
