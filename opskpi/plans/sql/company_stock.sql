-- Stock on hand per owning company in every snapshot (owners as inventory turnover assigns them).
WITH p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL
), inb AS (
  SELECT ii.date, ii.item_id, arg_max(p.company_id, ii.inventory_item_id) AS company_id
  FROM (SELECT DISTINCT * FROM inventory_item) ii
  JOIN (SELECT DISTINCT date, inventory_id, project_id FROM inventory) i ON ii.date = i.date AND ii.inventory_id = i.inventory_id
  JOIN p ON i.date = p.date AND i.project_id = p.project_id
  WHERE p.company_id IS NOT NULL
  GROUP BY ii.date, ii.item_id
), outb AS (
  SELECT li.date, li.item_id, arg_max_null(p.company_id, li.logistics_item_id) AS company_id
  FROM (SELECT DISTINCT date, logistics_item_id, item_id, logistics_id FROM logistics_item) li
  LEFT JOIN (SELECT DISTINCT date, logistics_id, project_id FROM logistics) l ON li.date = l.date AND li.logistics_id = l.logistics_id
  LEFT JOIN p ON l.date = p.date AND l.project_id = p.project_id
  GROUP BY li.date, li.item_id
), owner AS (
  SELECT date, item_id, company_id FROM inb
  UNION ALL
  SELECT o.date, o.item_id, o.company_id FROM outb o
  WHERE NOT EXISTS (SELECT 1 FROM inb WHERE inb.date = o.date AND inb.item_id = o.item_id)
)
SELECT it.date, o.company_id,
  sum(coalesce(CASE WHEN isnan(item_quantity) THEN NULL ELSE item_quantity END, 0)) AS stock,
  count(DISTINCT it.item_id) AS item_count
FROM item it JOIN owner o ON it.date = o.date AND it.item_id = o.item_id
WHERE o.company_id IS NOT NULL
GROUP BY it.date, o.company_id
