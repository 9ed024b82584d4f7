-- Lead time in hours of every task completed in January 2026, as of the 2026-01-31 snapshot.
WITH raw AS (
  SELECT DISTINCT date, 'logistics' AS task_type, logistics_id AS task_id, project_id,
    logistic_created_at AS cr, logistics_status AS st, logistics_completed_at AS co
  FROM logistics WHERE date = DATE '2026-01-31'
  UNION
  SELECT DISTINCT date, 'inventory', inventory_id, project_id, inventory_created_at, inventory_status, inventory_completed_at
  FROM inventory WHERE date = DATE '2026-01-31'
), parsed AS (
  SELECT task_type, task_id, project_id, st,
    CASE WHEN regexp_full_match(cr, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(cr, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(co, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(co, 'T', ' ') AS TIMESTAMP) END AS e
  FROM raw
), p AS (
  SELECT DISTINCT project_id, company_id FROM project
  WHERE date = DATE '2026-01-31' AND project_id IS NOT NULL AND company_id IS NOT NULL
)
SELECT DATE '2026-01-31' AS target_date, x.task_type, p.company_id, x.task_id,
  (epoch_us(e) - epoch_us(s)) / 3600000000.0 AS lead_time
FROM parsed x JOIN p ON x.project_id = p.project_id
WHERE upper(st) = 'COMPLETED' AND s IS NOT NULL AND e IS NOT NULL
  AND e >= TIMESTAMP '2026-01-01' AND e < TIMESTAMP '2026-02-01'
