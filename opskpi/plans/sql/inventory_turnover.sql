-- Shipped quantity since 2026-01-01 over the average stock of 2026-01-01 and 2026-01-31, per owning company.
WITH p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL
), inb AS (
  SELECT ii.date, ii.item_id, arg_max(p.company_id, ii.inventory_item_id) AS company_id
  FROM (SELECT DISTINCT * FROM inventory_item) ii
  JOIN (SELECT DISTINCT date, inventory_id, project_id FROM inventory) i ON ii.date = i.date AND ii.inventory_id = i.inventory_id
  JOIN p ON i.date = p.date AND i.project_id = p.project_id
  WHERE p.company_id IS NOT NULL AND ii.date IN (DATE '2026-01-01', DATE '2026-01-31')
  GROUP BY ii.date, ii.item_id
), outb AS (
  SELECT li.date, li.item_id, arg_max_null(p.company_id, li.logistics_item_id) AS company_id
  FROM (SELECT DISTINCT date, logistics_item_id, item_id, logistics_id FROM logistics_item) li
  LEFT JOIN (SELECT DISTINCT date, logistics_id, project_id FROM logistics) l ON li.date = l.date AND li.logistics_id = l.logistics_id
  LEFT JOIN p ON l.date = p.date AND l.project_id = p.project_id
  WHERE li.date IN (DATE '2026-01-01', DATE '2026-01-31')
  GROUP BY li.date, li.item_id
), owner AS (
  SELECT date, item_id, company_id FROM inb
  UNION ALL
  SELECT o.date, o.item_id, o.company_id FROM outb o
  WHERE NOT EXISTS (SELECT 1 FROM inb WHERE inb.date = o.date AND inb.item_id = o.item_id)
), stock AS (
  SELECT it.date, o.company_id, sum(coalesce(CASE WHEN isnan(item_quantity) THEN NULL ELSE item_quantity END, 0)) AS stock
  FROM item it JOIN owner o ON it.date = o.date AND it.item_id = o.item_id
  WHERE o.company_id IS NOT NULL
  GROUP BY it.date, o.company_id
), lines AS (
  SELECT li.date, o.company_id, li.logistics_item_id,
    coalesce(max(CASE WHEN isnan(logistics_processed_quantity) THEN NULL ELSE logistics_processed_quantity END), 0) AS q
  FROM logistics_item li JOIN owner o ON li.date = o.date AND li.item_id = o.item_id
  WHERE o.company_id IS NOT NULL
  GROUP BY li.date, o.company_id, li.logistics_item_id
), shipped AS (
  SELECT t.company_id, sum(greatest(t.q - coalesce(m.q, 0), 0)) AS shipped
  FROM (SELECT * FROM lines WHERE date = DATE '2026-01-31') t
  LEFT JOIN (SELECT * FROM lines WHERE date = DATE '2026-01-01') m
    ON t.company_id = m.company_id AND t.logistics_item_id = m.logistics_item_id
  GROUP BY t.company_id
), parts AS (
  SELECT company_id, stock AS m0, 0 AS t, 0 AS sh FROM stock WHERE date = DATE '2026-01-01'
  UNION ALL SELECT company_id, 0, stock, 0 FROM stock WHERE date = DATE '2026-01-31'
  UNION ALL SELECT company_id, 0, 0, shipped FROM shipped
), agg AS (
  SELECT company_id, sum(sh)::DOUBLE AS shipped_quantity, ((sum(m0) + sum(t)) / 2)::DOUBLE AS average_stock
  FROM parts GROUP BY company_id
)
SELECT DATE '2026-01-31' AS target_date, company_id, shipped_quantity, average_stock,
  CASE WHEN average_stock = 0 THEN 0.0 ELSE round_even(shipped_quantity / average_stock * 1000, 0) / 1000 END AS inventory_turnover
FROM agg
