-- Owned items below their safety stock per snapshot date and company, and their total shortfall.
WITH p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL AND company_id IS NOT NULL
), inb AS (
  SELECT ii.date, ii.item_id, arg_max(p.company_id, ii.inventory_item_id) AS company_id
  FROM inventory_item ii JOIN inventory i ON ii.date = i.date AND ii.inventory_id = i.inventory_id
  JOIN p ON i.date = p.date AND i.project_id = p.project_id
  GROUP BY ii.date, ii.item_id
), outb AS (
  SELECT li.date, li.item_id, arg_max(p.company_id, li.logistics_item_id) AS company_id
  FROM logistics_item li JOIN logistics l ON li.date = l.date AND li.logistics_id = l.logistics_id
  JOIN p ON l.date = p.date AND l.project_id = p.project_id
  GROUP BY li.date, li.item_id
), owner AS (
  SELECT * FROM inb
  UNION ALL
  SELECT * FROM outb WHERE NOT EXISTS (SELECT 1 FROM inb WHERE inb.date = outb.date AND inb.item_id = outb.item_id)
), it AS (
  SELECT DISTINCT date, item_id,
    CASE WHEN item_quantity IS NULL OR isnan(item_quantity) THEN 0 ELSE item_quantity END AS q,
    CASE WHEN safety_stock IS NULL OR isnan(safety_stock) THEN 0 ELSE safety_stock END AS s
  FROM item
)
SELECT it.date, o.company_id, count(*) AS total_items, count(*) FILTER (q < s) AS short_items,
  coalesce(sum(s - q) FILTER (q < s), 0) AS total_shortfall
FROM it JOIN owner o ON it.date = o.date AND it.item_id = o.item_id
GROUP BY it.date, o.company_id
