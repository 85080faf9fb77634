-- count, mean, sample std, min, quartiles and max of each numeric column.
WITH tok AS (
  SELECT
    CASE WHEN uid IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE uid END AS uid,
    CASE WHEN file_name IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE file_name END AS file_name,
    line_no,
    received_at,
    CASE WHEN community_id IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE community_id END AS community_id,
    CASE WHEN ts IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ts END AS ts,
    CASE WHEN datetime IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE datetime END AS datetime,
    CASE WHEN src_ip_zeek IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE src_ip_zeek END AS src_ip_zeek,
    CASE WHEN src_port_zeek IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE src_port_zeek END AS src_port_zeek,
    CASE WHEN dest_ip_zeek IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dest_ip_zeek END AS dest_ip_zeek,
    CASE WHEN dest_port_zeek IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dest_port_zeek END AS dest_port_zeek,
    CASE WHEN proto IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE proto END AS proto,
    CASE WHEN service IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE service END AS service,
    CASE WHEN duration IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE duration END AS duration,
    CASE WHEN orig_bytes IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE orig_bytes END AS orig_bytes,
    CASE WHEN resp_bytes IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resp_bytes END AS resp_bytes,
    CASE WHEN conn_state IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE conn_state END AS conn_state,
    CASE WHEN local_orig IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE local_orig END AS local_orig,
    CASE WHEN local_resp IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE local_resp END AS local_resp,
    CASE WHEN missed_bytes IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE missed_bytes END AS missed_bytes,
    CASE WHEN history IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE history END AS history,
    CASE WHEN orig_pkts IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE orig_pkts END AS orig_pkts,
    CASE WHEN orig_ip_bytes IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE orig_ip_bytes END AS orig_ip_bytes,
    CASE WHEN resp_pkts IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resp_pkts END AS resp_pkts,
    CASE WHEN resp_ip_bytes IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE resp_ip_bytes END AS resp_ip_bytes,
    CASE WHEN vlan IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE vlan END AS vlan,
    CASE WHEN label_tactic IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE label_tactic END AS label_tactic,
    CASE WHEN label_technique IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE label_technique END AS label_technique,
    CASE WHEN label_cve IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE label_cve END AS label_cve,
    CASE WHEN mitre_attack_tactics IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE mitre_attack_tactics END AS mitre_attack_tactics,
    CASE WHEN label_binary IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE label_binary END AS label_binary,
    CASE WHEN src_ip IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE src_ip END AS src_ip,
    CASE WHEN src_port IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE src_port END AS src_port,
    CASE WHEN dest_ip IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dest_ip END AS dest_ip,
    CASE WHEN dest_port IN ('', 'None', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dest_port END AS dest_port
  FROM conn_records
),
v AS (
  SELECT 'ts' AS column_name, CASE WHEN regexp_full_match(ts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(ts, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(ts AS DOUBLE) END AS x FROM tok
  UNION ALL
  SELECT 'duration' AS column_name, coalesce(CASE WHEN regexp_full_match(duration, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(duration, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(duration AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'orig_bytes' AS column_name, coalesce(CASE WHEN regexp_full_match(orig_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(orig_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(orig_bytes AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'resp_bytes' AS column_name, coalesce(CASE WHEN regexp_full_match(resp_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(resp_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(resp_bytes AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'orig_pkts' AS column_name, coalesce(CASE WHEN regexp_full_match(orig_pkts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(orig_pkts, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(orig_pkts AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'resp_pkts' AS column_name, coalesce(CASE WHEN regexp_full_match(resp_pkts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(resp_pkts, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(resp_pkts AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'orig_ip_bytes' AS column_name, coalesce(CASE WHEN regexp_full_match(orig_ip_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(orig_ip_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(orig_ip_bytes AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'resp_ip_bytes' AS column_name, coalesce(CASE WHEN regexp_full_match(resp_ip_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(resp_ip_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(resp_ip_bytes AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'src_port_zeek' AS column_name, CASE WHEN regexp_full_match(src_port_zeek, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(src_port_zeek, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(src_port_zeek AS DOUBLE) END AS x FROM tok
  UNION ALL
  SELECT 'dest_port_zeek' AS column_name, CASE WHEN regexp_full_match(dest_port_zeek, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(dest_port_zeek, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(dest_port_zeek AS DOUBLE) END AS x FROM tok
  UNION ALL
  SELECT 'missed_bytes' AS column_name, coalesce(CASE WHEN regexp_full_match(missed_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(missed_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(missed_bytes AS DOUBLE) END, 0.0) AS x FROM tok
  UNION ALL
  SELECT 'vlan' AS column_name, coalesce(CASE WHEN regexp_full_match(vlan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(vlan, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(vlan AS DOUBLE) END, 0.0) AS x FROM tok
)
SELECT column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY column_name
