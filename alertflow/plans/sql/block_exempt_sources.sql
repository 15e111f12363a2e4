-- Each distinct source text and whether it starts with a protected prefix.
SELECT source_ip,
  (starts_with(source_ip, '192.168.') OR starts_with(source_ip, '10.') OR starts_with(source_ip, '172.16.')
   OR starts_with(source_ip, '172.17.') OR starts_with(source_ip, '172.18.') OR starts_with(source_ip, '172.19.')
   OR starts_with(source_ip, '172.2') OR starts_with(source_ip, '172.3') OR starts_with(source_ip, '127.')) AS block_exempt
FROM (SELECT DISTINCT source_ip FROM canonical)
