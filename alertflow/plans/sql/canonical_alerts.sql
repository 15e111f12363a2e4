-- The 13-column canonical alert of every record that parses (run time 2025-07-01 00:00:00).
SELECT
  coalesce(id, 'UNKNOWN') AS id,
  coalesce(ts_value, TIMESTAMP '2025-07-01 00:00:00') AS timestamp,
  coalesce(source_ip, src_ip, '0.0.0.0') AS source_ip,
  coalesce(destination_ip, dst_ip, '0.0.0.0') AS destination_ip,
  coalesce(event_type, type, 'Unknown') AS event_type,
  coalesce(description, "desc", 'No description') AS description,
  coalesce(severity, 'Low') AS severity,
  coalesce(user_agent, 'Unknown') AS user_agent,
  CAST(coalesce(sp_value, 0) AS INTEGER) AS source_port,
  CAST(coalesce(dp_value, 0) AS INTEGER) AS destination_port,
  coalesce(protocol, 'TCP') AS protocol,
  CAST(coalesce(by_value, 0) AS BIGINT) AS bytes_transferred,
  coalesce(status, 'New') AS status
FROM parsed
WHERE reject_reason IS NULL
