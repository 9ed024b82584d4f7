-- Share of tasks completed in January 2026 above their company's 80th percentile of the three previous month-ends.
WITH raw AS (
  SELECT DISTINCT date, 'logistics' AS task_type, logistics_id AS task_id, project_id,
    logistic_created_at AS cr, logistics_status AS st, logistics_completed_at AS co
  FROM logistics WHERE date IN (DATE '2025-10-31', DATE '2025-11-30', DATE '2025-12-31', DATE '2026-01-31')
  UNION
  SELECT DISTINCT date, 'inventory', inventory_id, project_id, inventory_created_at, inventory_status, inventory_completed_at
  FROM inventory WHERE date IN (DATE '2025-10-31', DATE '2025-11-30', DATE '2025-12-31', DATE '2026-01-31')
), parsed AS (
  SELECT date, task_type, task_id, project_id, st,
    CASE WHEN regexp_full_match(cr, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(cr, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(co, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(co, 'T', ' ') AS TIMESTAMP) END AS e
  FROM raw
), p AS (
  SELECT DISTINCT date, project_id, company_id FROM project WHERE project_id IS NOT NULL AND company_id IS NOT NULL
), lt AS (
  SELECT x.date, x.task_type, p.company_id, x.task_id, (epoch_us(e) - epoch_us(s)) / 3600000000.0 AS lead_time
  FROM parsed x JOIN p ON x.date = p.date AND x.project_id = p.project_id
  WHERE upper(st) = 'COMPLETED' AND s IS NOT NULL AND e IS NOT NULL
    AND e >= date_trunc('month', x.date) AND e < date_trunc('month', x.date) + INTERVAL 1 MONTH
), sla AS (
  SELECT company_id, task_type, quantile_cont(lead_time, 0.8) AS p80 FROM lt
  WHERE date < DATE '2026-01-01' AND lead_time > 0 GROUP BY company_id, task_type
), cur AS (
  SELECT lt.company_id, lt.task_type, coalesce(lt.lead_time > sla.p80, false) AS over
  FROM lt LEFT JOIN sla ON lt.company_id = sla.company_id AND lt.task_type = sla.task_type
  WHERE lt.date = DATE '2026-01-31'
), cnt AS (
  SELECT company_id, count(*) AS total, count(*) FILTER (WHERE over) AS delayed,
    count(*) FILTER (WHERE task_type = 'logistics') AS lt_n, count(*) FILTER (WHERE task_type = 'inventory') AS it_n,
    count(*) FILTER (WHERE task_type = 'logistics' AND over) AS ld_n, count(*) FILTER (WHERE task_type = 'inventory' AND over) AS id_n
  FROM cur GROUP BY company_id
), comp AS (
  SELECT DISTINCT company_id FROM project WHERE date = DATE '2026-01-31' AND company_id IS NOT NULL
)
SELECT DATE '2026-01-31' AS target_date, comp.company_id,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(delayed / total * 100 * 1000, 0) / 1000 END AS long_term_task_rate,
  coalesce(total, 0) AS total_task_count, coalesce(delayed, 0) AS total_delayed_count,
  coalesce(lt_n, 0) AS logistics_task_count, coalesce(it_n, 0) AS inventory_task_count,
  coalesce(ld_n, 0) AS logistics_delayed_count, coalesce(id_n, 0) AS inventory_delayed_count
FROM comp LEFT JOIN cnt ON comp.company_id = cnt.company_id
