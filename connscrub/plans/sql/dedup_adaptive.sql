-- Both exports deduplicated on uid when no row with its critical fields lacks one, else on the flow hash.
WITH u AS (
  SELECT file_name, line_no, CASE WHEN uid IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE uid END AS uid, CASE WHEN community_id IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE community_id END AS community_id,
         CASE WHEN src_ip_zeek IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE src_ip_zeek END AS src_ip_zeek, CASE WHEN dest_ip_zeek IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dest_ip_zeek END AS dest_ip_zeek, CASE WHEN proto IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE proto END AS proto
  FROM (SELECT file_name, line_no, uid, community_id, src_ip_zeek, dest_ip_zeek, proto FROM conn_records
        UNION ALL SELECT file_name, line_no, uid, community_id, src_ip_zeek, dest_ip_zeek, proto FROM conn_partial)
),
c AS (SELECT * FROM u WHERE src_ip_zeek IS NOT NULL AND dest_ip_zeek IS NOT NULL AND proto IS NOT NULL),
choice AS (SELECT count(*) FILTER (WHERE uid IS NULL) = 0 AS by_uid FROM c),
r AS (SELECT CASE WHEN by_uid THEN 'uid' ELSE 'community_id' END AS dedup_key,
             CASE WHEN by_uid THEN uid ELSE community_id END AS key_value, file_name, line_no,
             row_number() OVER (PARTITION BY CASE WHEN by_uid THEN uid ELSE community_id END ORDER BY file_name, line_no) AS rn
      FROM c, choice)
SELECT dedup_key, key_value, file_name, line_no FROM r WHERE rn = 1
