-- Both KPI histories as one long table: dates parsed (a time of day dropped), NaN values as null.
SELECT 'shipmentLeadTimeAvg' AS series, CAST(companyId AS BIGINT) AS companyId,
  CASE WHEN regexp_full_match(CAST(snapshotDate AS VARCHAR), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
    THEN try_cast(substr(CAST(snapshotDate AS VARCHAR), 1, 10) AS DATE) END AS snapshotDate,
  CASE WHEN isnan(shipmentLeadTimeAvg) THEN NULL ELSE CAST(shipmentLeadTimeAvg AS DOUBLE) END AS value
FROM leadtime_history
UNION ALL
SELECT 'turnOverRate', CAST(companyId AS BIGINT),
  CASE WHEN regexp_full_match(CAST(snapshotDate AS VARCHAR), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
    THEN try_cast(substr(CAST(snapshotDate AS VARCHAR), 1, 10) AS DATE) END,
  CASE WHEN isnan(turnOverRate) THEN NULL ELSE CAST(turnOverRate AS DOUBLE) END
FROM turnover_history
