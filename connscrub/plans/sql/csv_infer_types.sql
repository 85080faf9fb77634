-- Inferred type of each text column no rule types.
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
)
SELECT 'uid' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(uid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(uid, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(uid) THEN 'double' WHEN count(*) FILTER (WHERE lower(uid) IN ('true', 'false')) = count(uid) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'community_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(community_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(community_id, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(community_id) THEN 'double' WHEN count(*) FILTER (WHERE lower(community_id) IN ('true', 'false')) = count(community_id) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'src_ip_zeek' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(src_ip_zeek, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(src_ip_zeek, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(src_ip_zeek) THEN 'double' WHEN count(*) FILTER (WHERE lower(src_ip_zeek) IN ('true', 'false')) = count(src_ip_zeek) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'dest_ip_zeek' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(dest_ip_zeek, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(dest_ip_zeek, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(dest_ip_zeek) THEN 'double' WHEN count(*) FILTER (WHERE lower(dest_ip_zeek) IN ('true', 'false')) = count(dest_ip_zeek) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'proto' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(proto, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(proto, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(proto) THEN 'double' WHEN count(*) FILTER (WHERE lower(proto) IN ('true', 'false')) = count(proto) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'service' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(service, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(service, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(service) THEN 'double' WHEN count(*) FILTER (WHERE lower(service) IN ('true', 'false')) = count(service) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'conn_state' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(conn_state, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(conn_state, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(conn_state) THEN 'double' WHEN count(*) FILTER (WHERE lower(conn_state) IN ('true', 'false')) = count(conn_state) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'history' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(history, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(history, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(history) THEN 'double' WHEN count(*) FILTER (WHERE lower(history) IN ('true', 'false')) = count(history) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'label_tactic' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(label_tactic, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(label_tactic, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(label_tactic) THEN 'double' WHEN count(*) FILTER (WHERE lower(label_tactic) IN ('true', 'false')) = count(label_tactic) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'label_technique' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(label_technique, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(label_technique, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(label_technique) THEN 'double' WHEN count(*) FILTER (WHERE lower(label_technique) IN ('true', 'false')) = count(label_technique) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'label_cve' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(label_cve, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(label_cve, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(label_cve) THEN 'double' WHEN count(*) FILTER (WHERE lower(label_cve) IN ('true', 'false')) = count(label_cve) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'mitre_attack_tactics' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(mitre_attack_tactics, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(mitre_attack_tactics, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(mitre_attack_tactics) THEN 'double' WHEN count(*) FILTER (WHERE lower(mitre_attack_tactics) IN ('true', 'false')) = count(mitre_attack_tactics) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'src_ip' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(src_ip, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(src_ip, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(src_ip) THEN 'double' WHEN count(*) FILTER (WHERE lower(src_ip) IN ('true', 'false')) = count(src_ip) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'dest_ip' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(dest_ip, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(dest_ip, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(dest_ip) THEN 'double' WHEN count(*) FILTER (WHERE lower(dest_ip) IN ('true', 'false')) = count(dest_ip) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'src_port' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(src_port, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(src_port, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(src_port) THEN 'double' WHEN count(*) FILTER (WHERE lower(src_port) IN ('true', 'false')) = count(src_port) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
UNION ALL
SELECT 'dest_port' AS column_name, CASE WHEN count(*) FILTER (WHERE (regexp_full_match(dest_port, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(dest_port, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])'))) = count(dest_port) THEN 'double' WHEN count(*) FILTER (WHERE lower(dest_port) IN ('true', 'false')) = count(dest_port) THEN 'boolean' ELSE 'string' END AS inferred_type FROM tok
