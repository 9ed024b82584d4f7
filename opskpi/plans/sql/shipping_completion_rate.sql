-- Shipments due in January 2026 (open at 2025-12-31 or created in January) and how many were done.
WITH p AS (
  SELECT DISTINCT project_id, company_id FROM project
  WHERE date = DATE '2026-01-31' AND project_id IS NOT NULL AND company_id IS NOT NULL
), l AS (
  SELECT date, logistics_id, project_id,
    coalesce(upper(logistics_status) = 'COMPLETED', false) AS done_status,
    CASE WHEN regexp_full_match(logistic_created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      THEN try_cast(replace(logistic_created_at, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(logistics_completed_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      THEN try_cast(replace(logistics_completed_at, 'T', ' ') AS TIMESTAMP) END AS e
  FROM logistics WHERE logistics_id IS NOT NULL AND date IN (DATE '2025-12-31', DATE '2026-01-31')
), eligible AS (
  SELECT DISTINCT p.company_id, l.logistics_id FROM l JOIN p ON l.project_id = p.project_id
  WHERE (l.date = DATE '2025-12-31' AND NOT l.done_status)
     OR (l.date = DATE '2026-01-31' AND l.s >= TIMESTAMP '2026-01-01' AND l.s < TIMESTAMP '2026-02-01')
), done AS (
  SELECT DISTINCT p.company_id, l.logistics_id FROM l JOIN p ON l.project_id = p.project_id
  WHERE l.date = DATE '2026-01-31' AND l.done_status AND l.e >= TIMESTAMP '2026-01-01' AND l.e < TIMESTAMP '2026-02-01'
)
SELECT DATE '2026-01-31' AS target_date, e.company_id,
  count(*) AS total_requested_shipping,
  count(d.logistics_id) AS completed_shipping,
  round_even(count(d.logistics_id) / count(*) * 100 * 1000, 0) / 1000 AS shipping_completion_rate
FROM eligible e LEFT JOIN done d ON e.company_id = d.company_id AND e.logistics_id = d.logistics_id
GROUP BY e.company_id
