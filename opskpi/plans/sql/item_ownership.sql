-- Owner of every item in each snapshot: last inbound line reaching a company, else last such outbound line.
WITH p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL AND company_id IS NOT NULL
), inb AS (
  SELECT ii.date, ii.item_id, ii.inventory_item_id AS line_id, p.company_id, p.project_id
  FROM (SELECT DISTINCT * FROM inventory_item) ii
  JOIN (SELECT DISTINCT date, inventory_id, project_id FROM inventory) i ON ii.date = i.date AND ii.inventory_id = i.inventory_id
  JOIN p ON i.date = p.date AND i.project_id = p.project_id
), outb AS (
  SELECT li.date, li.item_id, li.logistics_item_id AS line_id, p.company_id, p.project_id
  FROM (SELECT DISTINCT date, logistics_item_id, item_id, logistics_id FROM logistics_item) li
  JOIN (SELECT DISTINCT date, logistics_id, project_id FROM logistics) l ON li.date = l.date AND li.logistics_id = l.logistics_id
  JOIN p ON l.date = p.date AND l.project_id = p.project_id
), cand AS (
  SELECT *, 1 AS prio FROM inb UNION ALL SELECT *, 0 FROM outb
)
SELECT date, item_id, arg_max(company_id, (prio, line_id, company_id, project_id)) AS company_id,
  arg_max(project_id, (prio, line_id, company_id, project_id)) AS project_id,
  CASE WHEN max(prio) = 1 THEN 'inbound' ELSE 'outbound' END AS source
FROM cand GROUP BY date, item_id
