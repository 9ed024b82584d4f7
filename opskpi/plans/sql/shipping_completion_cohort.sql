-- Shipments due in January 2026 per company (open at 2025-12-31 or created in January), with their flags.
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
), flagged AS (
  SELECT p.company_id, l.logistics_id,
    l.date = DATE '2025-12-31' AND NOT l.done_status AS carried,
    l.date = DATE '2026-01-31' AND coalesce(l.s >= TIMESTAMP '2026-01-01' AND l.s < TIMESTAMP '2026-02-01', false) AS created,
    l.date = DATE '2026-01-31' AND l.done_status
      AND coalesce(l.e >= TIMESTAMP '2026-01-01' AND l.e < TIMESTAMP '2026-02-01', false) AS done
  FROM l JOIN p ON l.project_id = p.project_id
), pairs AS (
  SELECT company_id, logistics_id, bool_or(carried) AS carried_over, bool_or(created) AS created_in_month,
    bool_or(done) AS is_done
  FROM flagged GROUP BY company_id, logistics_id
)
SELECT DATE '2026-01-31' AS target_date, company_id, logistics_id, carried_over, created_in_month, is_done
FROM pairs WHERE carried_over OR created_in_month
