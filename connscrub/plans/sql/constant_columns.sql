-- Columns of the typed and filled table with at most one distinct value, null counting as a value.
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
typed AS (
  SELECT
    uid,
    file_name,
    line_no,
    received_at,
    community_id,
    CASE WHEN regexp_full_match(ts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(ts, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(ts AS DOUBLE) END AS ts,
    CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN datetime ELSE datetime || 'Z' END AS TIMESTAMPTZ) END AS datetime,
    src_ip_zeek,
    CASE WHEN regexp_full_match(src_port_zeek, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(src_port_zeek, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(src_port_zeek AS DOUBLE) END AS src_port_zeek,
    dest_ip_zeek,
    CASE WHEN regexp_full_match(dest_port_zeek, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(dest_port_zeek, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(dest_port_zeek AS DOUBLE) END AS dest_port_zeek,
    proto,
    coalesce(service, 'unknown') AS service,
    coalesce(CASE WHEN regexp_full_match(duration, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(duration, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(duration AS DOUBLE) END, 0.0) AS duration,
    coalesce(CASE WHEN regexp_full_match(orig_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(orig_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(orig_bytes AS DOUBLE) END, 0.0) AS orig_bytes,
    coalesce(CASE WHEN regexp_full_match(resp_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(resp_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(resp_bytes AS DOUBLE) END, 0.0) AS resp_bytes,
    coalesce(conn_state, 'unknown') AS conn_state,
    CASE WHEN lower(local_orig) = 'true' THEN true WHEN lower(local_orig) = 'false' THEN false END AS local_orig,
    CASE WHEN lower(local_resp) = 'true' THEN true WHEN lower(local_resp) = 'false' THEN false END AS local_resp,
    coalesce(CASE WHEN regexp_full_match(missed_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(missed_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(missed_bytes AS DOUBLE) END, 0.0) AS missed_bytes,
    coalesce(history, '') AS history,
    coalesce(CASE WHEN regexp_full_match(orig_pkts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(orig_pkts, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(orig_pkts AS DOUBLE) END, 0.0) AS orig_pkts,
    coalesce(CASE WHEN regexp_full_match(orig_ip_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(orig_ip_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(orig_ip_bytes AS DOUBLE) END, 0.0) AS orig_ip_bytes,
    coalesce(CASE WHEN regexp_full_match(resp_pkts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(resp_pkts, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(resp_pkts AS DOUBLE) END, 0.0) AS resp_pkts,
    coalesce(CASE WHEN regexp_full_match(resp_ip_bytes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(resp_ip_bytes, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(resp_ip_bytes AS DOUBLE) END, 0.0) AS resp_ip_bytes,
    coalesce(CASE WHEN regexp_full_match(vlan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(vlan, '[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])') THEN TRY_CAST(vlan AS DOUBLE) END, 0.0) AS vlan,
    coalesce(label_tactic, 'none') AS label_tactic,
    coalesce(label_technique, 'none') AS label_technique,
    coalesce(label_cve, 'none') AS label_cve,
    coalesce(mitre_attack_tactics, 'none') AS mitre_attack_tactics,
    label_binary,
    src_ip,
    src_port,
    dest_ip,
    dest_port,
    (src_ip_zeek IS NULL OR dest_ip_zeek IS NULL OR proto IS NULL) AS critical
  FROM tok
),
t AS (SELECT * EXCLUDE (critical, label_binary), coalesce(lower(trim(label_binary, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('true', '1', 'yes', 'attack', 'malicious'), false) AS label_binary FROM typed),
c AS (
  SELECT 'uid' AS column_name, CASE WHEN count(uid) = 0 OR (count(uid) = count(*) AND min(uid) = max(uid)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'file_name' AS column_name, CASE WHEN count(file_name) = 0 OR (count(file_name) = count(*) AND min(file_name) = max(file_name)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'line_no' AS column_name, CASE WHEN count(line_no) = 0 OR (count(line_no) = count(*) AND min(line_no) = max(line_no)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'received_at' AS column_name, CASE WHEN count(received_at) = 0 OR (count(received_at) = count(*) AND min(received_at) = max(received_at)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'community_id' AS column_name, CASE WHEN count(community_id) = 0 OR (count(community_id) = count(*) AND min(community_id) = max(community_id)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'ts' AS column_name, CASE WHEN count(ts) = 0 OR (count(ts) = count(*) AND min(ts) = max(ts)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'datetime' AS column_name, CASE WHEN count(datetime) = 0 OR (count(datetime) = count(*) AND min(datetime) = max(datetime)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'src_ip_zeek' AS column_name, CASE WHEN count(src_ip_zeek) = 0 OR (count(src_ip_zeek) = count(*) AND min(src_ip_zeek) = max(src_ip_zeek)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'src_port_zeek' AS column_name, CASE WHEN count(src_port_zeek) = 0 OR (count(src_port_zeek) = count(*) AND min(src_port_zeek) = max(src_port_zeek)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'dest_ip_zeek' AS column_name, CASE WHEN count(dest_ip_zeek) = 0 OR (count(dest_ip_zeek) = count(*) AND min(dest_ip_zeek) = max(dest_ip_zeek)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'dest_port_zeek' AS column_name, CASE WHEN count(dest_port_zeek) = 0 OR (count(dest_port_zeek) = count(*) AND min(dest_port_zeek) = max(dest_port_zeek)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'proto' AS column_name, CASE WHEN count(proto) = 0 OR (count(proto) = count(*) AND min(proto) = max(proto)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'service' AS column_name, CASE WHEN count(service) = 0 OR (count(service) = count(*) AND min(service) = max(service)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'duration' AS column_name, CASE WHEN count(duration) = 0 OR (count(duration) = count(*) AND min(duration) = max(duration)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'orig_bytes' AS column_name, CASE WHEN count(orig_bytes) = 0 OR (count(orig_bytes) = count(*) AND min(orig_bytes) = max(orig_bytes)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'resp_bytes' AS column_name, CASE WHEN count(resp_bytes) = 0 OR (count(resp_bytes) = count(*) AND min(resp_bytes) = max(resp_bytes)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'conn_state' AS column_name, CASE WHEN count(conn_state) = 0 OR (count(conn_state) = count(*) AND min(conn_state) = max(conn_state)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'local_orig' AS column_name, CASE WHEN count(local_orig) = 0 OR (count(local_orig) = count(*) AND min(local_orig) = max(local_orig)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'local_resp' AS column_name, CASE WHEN count(local_resp) = 0 OR (count(local_resp) = count(*) AND min(local_resp) = max(local_resp)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'missed_bytes' AS column_name, CASE WHEN count(missed_bytes) = 0 OR (count(missed_bytes) = count(*) AND min(missed_bytes) = max(missed_bytes)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'history' AS column_name, CASE WHEN count(history) = 0 OR (count(history) = count(*) AND min(history) = max(history)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'orig_pkts' AS column_name, CASE WHEN count(orig_pkts) = 0 OR (count(orig_pkts) = count(*) AND min(orig_pkts) = max(orig_pkts)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'orig_ip_bytes' AS column_name, CASE WHEN count(orig_ip_bytes) = 0 OR (count(orig_ip_bytes) = count(*) AND min(orig_ip_bytes) = max(orig_ip_bytes)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'resp_pkts' AS column_name, CASE WHEN count(resp_pkts) = 0 OR (count(resp_pkts) = count(*) AND min(resp_pkts) = max(resp_pkts)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'resp_ip_bytes' AS column_name, CASE WHEN count(resp_ip_bytes) = 0 OR (count(resp_ip_bytes) = count(*) AND min(resp_ip_bytes) = max(resp_ip_bytes)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'vlan' AS column_name, CASE WHEN count(vlan) = 0 OR (count(vlan) = count(*) AND min(vlan) = max(vlan)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'label_tactic' AS column_name, CASE WHEN count(label_tactic) = 0 OR (count(label_tactic) = count(*) AND min(label_tactic) = max(label_tactic)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'label_technique' AS column_name, CASE WHEN count(label_technique) = 0 OR (count(label_technique) = count(*) AND min(label_technique) = max(label_technique)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'label_cve' AS column_name, CASE WHEN count(label_cve) = 0 OR (count(label_cve) = count(*) AND min(label_cve) = max(label_cve)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'mitre_attack_tactics' AS column_name, CASE WHEN count(mitre_attack_tactics) = 0 OR (count(mitre_attack_tactics) = count(*) AND min(mitre_attack_tactics) = max(mitre_attack_tactics)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'label_binary' AS column_name, CASE WHEN count(label_binary) = 0 OR (count(label_binary) = count(*) AND min(label_binary) = max(label_binary)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'src_ip' AS column_name, CASE WHEN count(src_ip) = 0 OR (count(src_ip) = count(*) AND min(src_ip) = max(src_ip)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'src_port' AS column_name, CASE WHEN count(src_port) = 0 OR (count(src_port) = count(*) AND min(src_port) = max(src_port)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'dest_ip' AS column_name, CASE WHEN count(dest_ip) = 0 OR (count(dest_ip) = count(*) AND min(dest_ip) = max(dest_ip)) THEN 1 ELSE 0 END AS k FROM t
  UNION ALL
  SELECT 'dest_port' AS column_name, CASE WHEN count(dest_port) = 0 OR (count(dest_port) = count(*) AND min(dest_port) = max(dest_port)) THEN 1 ELSE 0 END AS k FROM t
)
SELECT column_name FROM c WHERE k = 1
