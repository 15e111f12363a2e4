-- Raw alert records with every field chosen (canonical, else alias) and the
-- event time and numbers parsed, plus the reject reason (DuckDB dialect).
SELECT *,
  CASE
    WHEN ts_status = 'bad' THEN 'timestamp'
    WHEN sp_status = 'bad' THEN 'source_port'
    WHEN dp_status = 'bad' THEN 'destination_port'
    WHEN by_status = 'bad' THEN 'bytes_transferred'
  END AS reject_reason,
  CASE
    WHEN ts_status = 'bad' THEN timestamp
    WHEN sp_status = 'bad' THEN sp_text
    WHEN dp_status = 'bad' THEN dp_text
    WHEN by_status = 'bad' THEN by_text
  END AS reject_value
FROM (
  SELECT *,
    CASE WHEN timestamp IS NULL OR regexp_matches(timestamp, '^\s*$') THEN 'absent'
         WHEN ts_value IS NOT NULL THEN 'parsed' ELSE 'bad' END AS ts_status,
    CASE WHEN sp_text IS NULL OR regexp_matches(sp_text, '^\s*$') THEN 'absent'
         WHEN sp_value IS NOT NULL THEN 'parsed' ELSE 'bad' END AS sp_status,
    CASE WHEN dp_text IS NULL OR regexp_matches(dp_text, '^\s*$') THEN 'absent'
         WHEN dp_value IS NOT NULL THEN 'parsed' ELSE 'bad' END AS dp_status,
    CASE WHEN by_text IS NULL OR regexp_matches(by_text, '^\s*$') THEN 'absent'
         WHEN by_value IS NOT NULL THEN 'parsed' ELSE 'bad' END AS by_status
  FROM (
    SELECT *,
      CASE
        WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$')
             AND (zone_text IN ('', 'Z') OR (TRY_CAST(substr(zone_text, 2, 2) AS INTEGER) <= 18
                                              AND TRY_CAST(right(zone_text, 2) AS INTEGER) < 60))
          THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S')
               + to_microseconds(CAST(rpad(substr(regexp_extract(timestamp, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT))
               - to_minutes(CASE WHEN zone_text IN ('', 'Z') THEN 0
                                 ELSE (CASE WHEN substr(zone_text, 1, 1) = '-' THEN -1 ELSE 1 END)
                                      * (TRY_CAST(substr(zone_text, 2, 2) AS INTEGER) * 60 + TRY_CAST(right(zone_text, 2) AS INTEGER))
                            END)
        WHEN regexp_matches(timestamp, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
          THEN try_strptime(timestamp, '%m/%d/%Y %H:%M')
      END AS ts_value,
      CASE WHEN regexp_matches(regexp_replace(sp_text, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
           THEN TRY_CAST(regexp_extract(regexp_replace(sp_text, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sp_value,
      CASE WHEN regexp_matches(regexp_replace(dp_text, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
           THEN TRY_CAST(regexp_extract(regexp_replace(dp_text, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS dp_value,
      CASE WHEN regexp_matches(regexp_replace(by_text, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
           THEN TRY_CAST(regexp_extract(regexp_replace(by_text, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS by_value
    FROM (
      SELECT *,
        coalesce(source_port, src_port) AS sp_text,
        coalesce(destination_port, dst_port) AS dp_text,
        coalesce(bytes_transferred, bytes) AS by_text,
        regexp_extract(timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) AS zone_text
      FROM alert_records
    )
  )
)
