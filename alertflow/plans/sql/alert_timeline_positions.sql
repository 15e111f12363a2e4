-- Canonical alerts in event-time order; ties on (timestamp, id) share a position.
SELECT CAST(rank() OVER (ORDER BY timestamp, id) AS BIGINT) AS seq, id, timestamp, source_ip, event_type, severity
FROM canonical
