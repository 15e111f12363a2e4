-- Each distinct event-time text with its parse status and UTC value.
SELECT DISTINCT
  timestamp AS raw_text,
  ts_status AS status,
  CASE WHEN ts_status = 'absent' THEN TIMESTAMP '2025-07-01 00:00:00' ELSE ts_value END AS parsed
FROM parsed
