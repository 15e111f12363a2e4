-- SIEM feed items of rule level 7 or more from pages whose body is valid JSON.
-- A level written as digits (number or quoted text) is that number.
WITH pages AS (
  SELECT page_id, CAST(json_extract(body, '$.data.affected_items') AS JSON[]) AS items
  FROM siem_pages
  WHERE json_valid(body)
),
items AS (
  SELECT page_id, CAST(pos - 1 AS INTEGER) AS item_pos, items[pos] AS item
  FROM pages, generate_series(1, len(items)) AS g(pos)
),
fields AS (
  SELECT page_id, item_pos,
    json_extract_string(item, '$.id') AS item_id,
    json_extract_string(item, '$.rule.id') AS rule_id,
    CASE WHEN regexp_matches(json_extract_string(item, '$.rule.level'), '^[0-9]{1,9}$')
         THEN CAST(json_extract_string(item, '$.rule.level') AS INTEGER) END AS rule_level
  FROM items
)
SELECT page_id, item_pos, item_id, rule_id, rule_level,
  CASE WHEN rule_level >= 12 THEN 'critical' ELSE 'high' END AS severity
FROM fields
WHERE rule_level >= 7
