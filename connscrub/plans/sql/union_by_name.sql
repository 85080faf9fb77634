-- The two exports stacked, aligned by column name.
SELECT uid, file_name, line_no, received_at, community_id, ts, datetime, src_ip_zeek, src_port_zeek, dest_ip_zeek, dest_port_zeek, proto, service, duration, orig_bytes, resp_bytes, conn_state, local_orig, local_resp, missed_bytes, history, orig_pkts, orig_ip_bytes, resp_pkts, resp_ip_bytes, vlan, label_tactic, label_technique, label_cve, mitre_attack_tactics, label_binary, src_ip, src_port, dest_ip, dest_port FROM conn_records
UNION ALL BY NAME
SELECT * FROM conn_partial
