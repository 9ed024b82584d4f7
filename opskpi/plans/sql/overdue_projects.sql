-- Open projects past their expected end at 2026-01-31, with distinct open shipments and receipts.
WITH p AS (
  SELECT DISTINCT project_id, company_id, project_status,
    CASE WHEN regexp_full_match(project_expected_end_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(project_expected_end_date AS DATE) END AS expected_end
  FROM project WHERE date = DATE '2026-01-31' AND company_id IS NOT NULL
), s AS (
  SELECT project_id, count(DISTINCT logistics_id) AS n FROM logistics
  WHERE date = DATE '2026-01-31' AND upper(logistics_status) IS DISTINCT FROM 'COMPLETED' GROUP BY project_id
), r AS (
  SELECT project_id, count(DISTINCT inventory_id) AS n FROM inventory
  WHERE date = DATE '2026-01-31' AND upper(inventory_status) IS DISTINCT FROM 'COMPLETED' GROUP BY project_id
)
SELECT DATE '2026-01-31' AS target_date, p.project_id, company_id, project_status, expected_end,
  date_diff('day', expected_end, DATE '2026-01-31') AS days_overdue,
  coalesce(s.n, 0) AS open_shipments, coalesce(r.n, 0) AS open_receipts
FROM p LEFT JOIN s ON p.project_id = s.project_id LEFT JOIN r ON p.project_id = r.project_id
WHERE expected_end < DATE '2026-01-31' AND upper(project_status) IS DISTINCT FROM 'COMPLETED'
