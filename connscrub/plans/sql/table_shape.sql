-- Row and column counts of the raw table.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(35 AS INTEGER) AS n_columns FROM conn_records
