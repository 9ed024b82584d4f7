-- Monthly profile: January 2026 shipments (credited to the shipping project's company) over average stock
-- at 2026-01-01 and 2026-01-31; null when that average is zero.
WITH p AS (
  SELECT DISTINCT date, project_id, company_id FROM project
  WHERE date IN (DATE '2026-01-01', DATE '2026-01-31') AND project_id IS NOT NULL AND company_id IS NOT NULL
), inb AS (
  SELECT ii.date, ii.item_id, ii.inventory_item_id AS line_id, p.company_id, p.project_id
  FROM (SELECT DISTINCT * FROM inventory_item WHERE date IN (DATE '2026-01-01', DATE '2026-01-31')) ii
  JOIN (SELECT DISTINCT date, inventory_id, project_id FROM inventory) i ON ii.date = i.date AND ii.inventory_id = i.inventory_id
  JOIN p ON i.date = p.date AND i.project_id = p.project_id
), outb AS (
  SELECT li.date, li.item_id, li.logistics_item_id AS line_id, p.company_id, p.project_id
  FROM (SELECT DISTINCT date, logistics_item_id, item_id, logistics_id FROM logistics_item
        WHERE date IN (DATE '2026-01-01', DATE '2026-01-31')) li
  JOIN (SELECT DISTINCT date, logistics_id, project_id FROM logistics) l ON li.date = l.date AND li.logistics_id = l.logistics_id
  JOIN p ON l.date = p.date AND l.project_id = p.project_id
), cand AS (
  SELECT *, 1 AS prio FROM inb UNION ALL SELECT *, 0 FROM outb
), own AS (
  SELECT date, item_id, arg_max(company_id, (prio, line_id, company_id, project_id)) AS company_id
  FROM cand GROUP BY date, item_id
), it AS (
  SELECT DISTINCT date, item_id, CASE WHEN isnan(item_quantity) THEN NULL ELSE item_quantity END AS q
  FROM item WHERE date IN (DATE '2026-01-01', DATE '2026-01-31')
), stock AS (
  SELECT it.date, own.company_id, sum(coalesce(q, 0)) AS stock
  FROM it JOIN own ON it.date = own.date AND it.item_id = own.item_id GROUP BY it.date, own.company_id
), lines AS (
  SELECT li.date, p.company_id, li.logistics_item_id AS line, coalesce(max(li.q), 0) AS qty
  FROM (SELECT date, logistics_item_id, logistics_id,
          CASE WHEN isnan(logistics_processed_quantity) THEN NULL ELSE logistics_processed_quantity END AS q
        FROM logistics_item WHERE logistics_id IS NOT NULL AND date IN (DATE '2026-01-01', DATE '2026-01-31')) li
  JOIN (SELECT DISTINCT date, logistics_id, project_id FROM logistics WHERE logistics_id IS NOT NULL) l
    ON li.date = l.date AND li.logistics_id = l.logistics_id
  JOIN p ON l.date = p.date AND l.project_id = p.project_id
  GROUP BY li.date, p.company_id, li.logistics_item_id
), shipped AS (
  SELECT t.company_id, sum(greatest(t.qty - coalesce(m.qty, 0), 0)) AS shipped
  FROM lines t LEFT JOIN lines m ON m.date = DATE '2026-01-01' AND m.company_id = t.company_id AND m.line = t.line
  WHERE t.date = DATE '2026-01-31' GROUP BY t.company_id
), comp AS (
  SELECT company_id FROM stock UNION SELECT company_id FROM shipped
), agg AS (
  SELECT c.company_id, coalesce(s.shipped, 0) AS shipped,
    (coalesce((SELECT stock FROM stock WHERE date = DATE '2026-01-01' AND company_id = c.company_id), 0)
     + coalesce((SELECT stock FROM stock WHERE date = DATE '2026-01-31' AND company_id = c.company_id), 0)) / 2 AS avg_stock
  FROM comp c LEFT JOIN shipped s ON c.company_id = s.company_id
)
SELECT '2026-01' AS month, company_id,
  CASE WHEN avg_stock = 0 THEN NULL ELSE round_even(shipped / avg_stock * 1000, 0) / 1000 END AS turnover_monthly
FROM agg
