-- Endpoint risk score of every line that is a JSON object with an integer EventID.
WITH events AS (
  SELECT line_id,
    coalesce(json_extract_string(line, '$.EventData.Image'), 'unknown') AS process_name,
    coalesce(json_extract_string(line, '$.EventData.CommandLine'), '') AS command_line,
    coalesce(json_extract_string(line, '$.EventData.DestinationIp'), 'unknown') AS destination_ip,
    CAST(json_extract_string(line, '$.EventID') AS INTEGER) AS event_id
  FROM endpoint_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND regexp_matches(json_extract_string(line, '$.EventID'), '^-?[0-9]{1,9}$')
)
SELECT line_id,
  CAST(least(
    CASE WHEN contains(lower(process_name), 'powershell.exe') OR contains(lower(process_name), 'cmd.exe')
              OR contains(lower(process_name), 'rundll32.exe') OR contains(lower(process_name), 'regsvr32.exe')
         THEN 30 ELSE 0 END
    + CASE WHEN contains(lower(command_line), 'base64') OR contains(lower(command_line), 'encoded')
                OR contains(lower(command_line), 'bypass') OR contains(lower(command_line), 'hidden')
                OR contains(lower(command_line), 'downloadstring')
           THEN 40 ELSE 0 END
    + CASE WHEN destination_ip <> '' AND NOT (starts_with(destination_ip, '10.') OR starts_with(destination_ip, '192.168.')
                                              OR starts_with(destination_ip, '172.'))
           THEN 20 ELSE 0 END
    + CASE WHEN event_id IN (12, 13) THEN 15 ELSE 0 END,
    100) AS INTEGER) AS endpoint_risk_score
FROM events
