-- Owned items at 2026-01-31 with stock, safety stock and the secured flag of both profiles.
WITH p AS (
  SELECT DISTINCT project_id, company_id FROM project
  WHERE date = DATE '2026-01-31' AND project_id IS NOT NULL AND company_id IS NOT NULL
), inb AS (
  SELECT ii.item_id, max(ii.inventory_item_id) AS line_id, arg_max(p.company_id, ii.inventory_item_id) AS company_id
  FROM (SELECT DISTINCT * FROM inventory_item WHERE date = DATE '2026-01-31') ii
  JOIN (SELECT DISTINCT inventory_id, project_id FROM inventory WHERE date = DATE '2026-01-31') i ON ii.inventory_id = i.inventory_id
  JOIN p ON i.project_id = p.project_id
  GROUP BY ii.item_id
), outb AS (
  SELECT li.item_id, arg_max(p.company_id, li.logistics_item_id) AS company_id
  FROM (SELECT DISTINCT logistics_item_id, item_id, logistics_id FROM logistics_item WHERE date = DATE '2026-01-31') li
  JOIN (SELECT DISTINCT logistics_id, project_id FROM logistics WHERE date = DATE '2026-01-31') l ON li.logistics_id = l.logistics_id
  JOIN p ON l.project_id = p.project_id
  GROUP BY li.item_id
), owner AS (
  SELECT item_id, company_id FROM inb
  UNION ALL
  SELECT item_id, company_id FROM outb WHERE item_id NOT IN (SELECT item_id FROM inb)
), it AS (
  SELECT DISTINCT item_id,
    CASE WHEN isnan(item_quantity) THEN NULL ELSE item_quantity END AS q,
    CASE WHEN isnan(safety_stock) THEN NULL ELSE safety_stock END AS s
  FROM item WHERE date = DATE '2026-01-31'
)
SELECT DATE '2026-01-31' AS target_date, it.item_id, o.company_id, q AS item_quantity, s AS safety_stock,
  coalesce(q, 0) >= coalesce(s, 0) AS secured_daily,
  coalesce(q >= s, false) AS secured_monthly
FROM it JOIN owner o ON it.item_id = o.item_id
