-- Projects due in January 2026 (open at 2025-12-31 or created in January) and how many were done.
WITH pr AS (
  SELECT DISTINCT date, project_id, company_id,
    coalesce(upper(project_status) = 'COMPLETED', false) AS done_status,
    CASE WHEN regexp_full_match(project_create_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(project_create_date AS DATE) END AS c,
    CASE WHEN regexp_full_match(project_end_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(project_end_date AS DATE) END AS e
  FROM project
  WHERE project_id IS NOT NULL AND company_id IS NOT NULL AND date IN (DATE '2025-12-31', DATE '2026-01-31')
), eligible AS (
  SELECT DISTINCT company_id, project_id FROM pr
  WHERE (date = DATE '2025-12-31' AND NOT done_status)
     OR (date = DATE '2026-01-31' AND c >= DATE '2026-01-01' AND c < DATE '2026-02-01')
), done AS (
  SELECT DISTINCT company_id, project_id FROM pr
  WHERE date = DATE '2026-01-31' AND done_status AND e >= DATE '2026-01-01' AND e < DATE '2026-02-01'
)
SELECT DATE '2026-01-31' AS target_date, el.company_id,
  count(*) AS total_requested_projects,
  count(d.project_id) AS completed_projects,
  round_even(count(d.project_id) / count(*) * 100 * 1000, 0) / 1000 AS project_completion_rate
FROM eligible el LEFT JOIN done d ON el.company_id = d.company_id AND el.project_id = d.project_id
GROUP BY el.company_id
