-- Alerts whose source or destination is an allowlisted public resolver.
SELECT id, source_ip, destination_ip,
  source_ip IN ('8.8.8.8', '1.1.1.1', '208.67.222.222') AS source_allowlisted,
  destination_ip IN ('8.8.8.8', '1.1.1.1', '208.67.222.222') AS dest_allowlisted
FROM canonical
