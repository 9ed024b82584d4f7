-- Mean hours of shipments completed in January 2026, as of the 2026-01-31 snapshot.
WITH p AS (
  SELECT DISTINCT project_id, company_id FROM project
  WHERE date = DATE '2026-01-31' AND project_id IS NOT NULL AND company_id IS NOT NULL
), l AS (
  SELECT DISTINCT * FROM logistics WHERE date = DATE '2026-01-31'
), t AS (
  SELECT l.logistics_id, p.company_id, l.logistics_status,
    CASE WHEN regexp_full_match(l.logistic_created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      THEN try_cast(replace(l.logistic_created_at, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(l.logistics_completed_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
      THEN try_cast(replace(l.logistics_completed_at, 'T', ' ') AS TIMESTAMP) END AS e
  FROM l JOIN p ON l.project_id = p.project_id
), c AS (
  SELECT *, (epoch_us(e) - epoch_us(s)) / 3600000000.0 AS h FROM t
  WHERE upper(logistics_status) = 'COMPLETED' AND s IS NOT NULL AND e IS NOT NULL
    AND e >= TIMESTAMP '2026-01-01' AND e < TIMESTAMP '2026-02-01' AND e >= s
)
SELECT DATE '2026-01-31' AS target_date, company_id,
  round_even(avg(h) * 100, 0) / 100 AS shipment_lead_time_avg_hours,
  count(logistics_id) AS completed_count
FROM c GROUP BY company_id
