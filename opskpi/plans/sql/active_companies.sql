-- Companies with projects on each snapshot date and how many projects each has.
SELECT date, company_id, count(DISTINCT project_id) AS project_count
FROM project WHERE company_id IS NOT NULL GROUP BY date, company_id
