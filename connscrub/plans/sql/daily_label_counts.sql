-- Cleaned rows and attacks per UTC day.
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
choice AS (
  SELECT count(*) FILTER (WHERE uid IS NULL AND NOT critical) = 0 AS by_uid FROM typed
),
ranked AS (
  SELECT typed.*, CASE WHEN by_uid THEN uid ELSE community_id END AS key_value,
         row_number() OVER (PARTITION BY critical, CASE WHEN by_uid THEN uid ELSE community_id END
                            ORDER BY file_name, line_no) AS rn
  FROM typed, choice
),
labelled AS (
  SELECT ranked.*,
    CASE WHEN critical THEN 'critical'
         WHEN rn > 1 THEN 'duplicate'
         WHEN NOT coalesce(regexp_full_match(trim(src_ip_zeek, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '^((25[0-5]|2[0-4]\d|[01]?\d\d?)\.){3}(25[0-5]|2[0-4]\d|[01]?\d\d?)$') OR regexp_full_match(trim(src_ip_zeek, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '^([0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}$'), false) THEN 'source_ip'
         WHEN NOT coalesce(regexp_full_match(trim(dest_ip_zeek, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '^((25[0-5]|2[0-4]\d|[01]?\d\d?)\.){3}(25[0-5]|2[0-4]\d|[01]?\d\d?)$') OR regexp_full_match(trim(dest_ip_zeek, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '^([0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}$'), false) THEN 'dest_ip'
         WHEN NOT (coalesce(src_port_zeek BETWEEN 0 AND 65535, false)
                   AND coalesce(dest_port_zeek BETWEEN 0 AND 65535, false)) THEN 'port'
         WHEN NOT (orig_bytes >= 0 AND resp_bytes >= 0 AND orig_pkts >= 0 AND resp_pkts >= 0
                   AND missed_bytes >= 0) THEN 'counter'
         ELSE 'kept' END AS outcome
  FROM ranked
),
kept AS (
  SELECT file_name, line_no, datetime, src_ip_zeek, dest_ip_zeek, dest_port_zeek, orig_bytes, resp_bytes,
         trim(lower(proto), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS proto,
         trim(lower(service), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS service,
         trim(upper(conn_state), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS conn_state,
         label_tactic,
         coalesce(lower(trim(label_binary, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) IN ('true', '1', 'yes', 'attack', 'malicious'), false) AS label_binary
  FROM labelled WHERE outcome = 'kept'
)
SELECT CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_flows,
       CAST(count(*) FILTER (WHERE label_binary) AS BIGINT) AS n_attacks
FROM kept GROUP BY 1
