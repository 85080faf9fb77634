-- The first five raw rows in (file, line) order.
SELECT * FROM conn_records ORDER BY file_name, line_no LIMIT 5
