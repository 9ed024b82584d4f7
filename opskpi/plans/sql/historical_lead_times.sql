-- Lead times of tasks completed in each of the three month-ends before 2026-01-31, from their own snapshots.
WITH raw AS (
  SELECT DISTINCT date, 'logistics' AS task_type, logistics_id AS task_id, project_id,
    logistic_created_at AS cr, logistics_status AS st, logistics_completed_at AS co
  FROM logistics WHERE date IN (DATE '2025-10-31', DATE '2025-11-30', DATE '2025-12-31')
  UNION
  SELECT DISTINCT date, 'inventory', inventory_id, project_id, inventory_created_at, inventory_status, inventory_completed_at
  FROM inventory WHERE date IN (DATE '2025-10-31', DATE '2025-11-30', DATE '2025-12-31')
), parsed AS (
  SELECT date, task_type, task_id, project_id, st,
    CASE WHEN regexp_full_match(cr, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(cr, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(co, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(co, 'T', ' ') AS TIMESTAMP) END AS e
  FROM raw
), p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL AND company_id IS NOT NULL
)
SELECT DATE '2026-01-31' AS target_date, x.date AS snapshot_date, x.task_type, p.company_id, x.task_id,
  (epoch_us(e) - epoch_us(s)) / 3600000000.0 AS lead_time
FROM parsed x JOIN p ON x.date = p.date AND x.project_id = p.project_id
WHERE upper(st) = 'COMPLETED' AND s IS NOT NULL AND e IS NOT NULL
  AND e >= date_trunc('month', x.date) AND e < date_trunc('month', x.date) + INTERVAL 1 MONTH
