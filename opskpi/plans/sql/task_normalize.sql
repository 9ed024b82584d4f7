-- Every outbound and inbound task row of every snapshot, typed, with the company of its project that day.
WITH p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL
), raw AS (
  SELECT date, 'logistics' AS task_type, logistics_id AS task_id, project_id,
    logistic_created_at AS cr, logistics_status AS st, logistics_completed_at AS co
  FROM logistics
  UNION ALL
  SELECT date, 'inventory', inventory_id, project_id, inventory_created_at, inventory_status, inventory_completed_at
  FROM inventory
)
SELECT r.date, r.task_type, r.task_id, r.project_id, p.company_id,
  CASE WHEN regexp_full_match(cr, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(cr, 'T', ' ') AS TIMESTAMP) END AS start_at,
  CASE WHEN regexp_full_match(co, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(co, 'T', ' ') AS TIMESTAMP) END AS end_at,
  upper(st) AS status,
  coalesce(upper(st) = 'COMPLETED', false) AS is_completed
FROM raw r LEFT JOIN p ON r.date = p.date AND r.project_id = p.project_id
