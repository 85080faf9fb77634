-- The first row of each uid in (file, line) order.
SELECT uid, file_name, line_no FROM (
  SELECT uid, file_name, line_no, row_number() OVER (PARTITION BY uid ORDER BY file_name, line_no) AS rn
  FROM conn_records) WHERE rn = 1
