-- Alerts whose source text contains a watchlisted fragment.
SELECT id, source_ip,
  (contains(source_ip, '185.220.') OR contains(source_ip, '94.102.') OR contains(source_ip, '198.98.')
   OR contains(source_ip, '45.33.') OR contains(source_ip, '167.172.') OR contains(source_ip, '104.248.')) AS watchlisted
FROM canonical
