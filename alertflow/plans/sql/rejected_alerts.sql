-- Records with a present but unparseable time, port or byte count.
SELECT id, source_file, received_at, reject_reason AS reason, reject_value AS raw_value
FROM parsed
WHERE reject_reason IS NOT NULL
