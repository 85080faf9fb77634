-- Null count per column, for columns with nulls.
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
c AS (
  SELECT 'uid' AS column_name, CAST(count(*) FILTER (WHERE uid IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'file_name' AS column_name, CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'community_id' AS column_name, CAST(count(*) FILTER (WHERE community_id IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'ts' AS column_name, CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'datetime' AS column_name, CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'src_ip_zeek' AS column_name, CAST(count(*) FILTER (WHERE src_ip_zeek IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'src_port_zeek' AS column_name, CAST(count(*) FILTER (WHERE src_port_zeek IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'dest_ip_zeek' AS column_name, CAST(count(*) FILTER (WHERE dest_ip_zeek IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'dest_port_zeek' AS column_name, CAST(count(*) FILTER (WHERE dest_port_zeek IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'proto' AS column_name, CAST(count(*) FILTER (WHERE proto IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'service' AS column_name, CAST(count(*) FILTER (WHERE service IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'duration' AS column_name, CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'orig_bytes' AS column_name, CAST(count(*) FILTER (WHERE orig_bytes IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'resp_bytes' AS column_name, CAST(count(*) FILTER (WHERE resp_bytes IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'conn_state' AS column_name, CAST(count(*) FILTER (WHERE conn_state IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'local_orig' AS column_name, CAST(count(*) FILTER (WHERE local_orig IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'local_resp' AS column_name, CAST(count(*) FILTER (WHERE local_resp IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'missed_bytes' AS column_name, CAST(count(*) FILTER (WHERE missed_bytes IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'history' AS column_name, CAST(count(*) FILTER (WHERE history IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'orig_pkts' AS column_name, CAST(count(*) FILTER (WHERE orig_pkts IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'orig_ip_bytes' AS column_name, CAST(count(*) FILTER (WHERE orig_ip_bytes IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'resp_pkts' AS column_name, CAST(count(*) FILTER (WHERE resp_pkts IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'resp_ip_bytes' AS column_name, CAST(count(*) FILTER (WHERE resp_ip_bytes IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'vlan' AS column_name, CAST(count(*) FILTER (WHERE vlan IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'label_tactic' AS column_name, CAST(count(*) FILTER (WHERE label_tactic IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'label_technique' AS column_name, CAST(count(*) FILTER (WHERE label_technique IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'label_cve' AS column_name, CAST(count(*) FILTER (WHERE label_cve IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'mitre_attack_tactics' AS column_name, CAST(count(*) FILTER (WHERE mitre_attack_tactics IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'label_binary' AS column_name, CAST(count(*) FILTER (WHERE label_binary IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'src_ip' AS column_name, CAST(count(*) FILTER (WHERE src_ip IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'src_port' AS column_name, CAST(count(*) FILTER (WHERE src_port IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'dest_ip' AS column_name, CAST(count(*) FILTER (WHERE dest_ip IS NULL) AS BIGINT) AS null_count FROM tok
  UNION ALL
  SELECT 'dest_port' AS column_name, CAST(count(*) FILTER (WHERE dest_port IS NULL) AS BIGINT) AS null_count FROM tok
)
SELECT * FROM c WHERE null_count > 0
