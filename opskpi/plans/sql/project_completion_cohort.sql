-- Projects due in January 2026 per company (open at 2025-12-31 or created in January), with their flags.
WITH pr AS (
  SELECT DISTINCT date, project_id, company_id,
    coalesce(upper(project_status) = 'COMPLETED', false) AS done_status,
    CASE WHEN regexp_full_match(project_create_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(project_create_date AS DATE) END AS c,
    CASE WHEN regexp_full_match(project_end_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(project_end_date AS DATE) END AS e
  FROM project
  WHERE project_id IS NOT NULL AND company_id IS NOT NULL AND date IN (DATE '2025-12-31', DATE '2026-01-31')
), flagged AS (
  SELECT company_id, project_id,
    date = DATE '2025-12-31' AND NOT done_status AS carried,
    date = DATE '2026-01-31' AND coalesce(c >= DATE '2026-01-01' AND c < DATE '2026-02-01', false) AS created,
    date = DATE '2026-01-31' AND done_status AND coalesce(e >= DATE '2026-01-01' AND e < DATE '2026-02-01', false) AS done
  FROM pr
), pairs AS (
  SELECT company_id, project_id, bool_or(carried) AS carried_over, bool_or(created) AS created_in_month,
    bool_or(done) AS is_done
  FROM flagged GROUP BY company_id, project_id
)
SELECT DATE '2026-01-31' AS target_date, company_id, project_id, carried_over, created_in_month, is_done
FROM pairs WHERE carried_over OR created_in_month
