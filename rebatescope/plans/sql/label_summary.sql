SELECT anomaly_type, COUNT(*) AS labels, CAST(ROUND(SUM(estimated_impact), 2) AS DECIMAL(18,2)) AS impact,
       COUNT(*) FILTER (WHERE recoverable) AS recoverable_labels
FROM anomaly_labels GROUP BY anomaly_type
UNION ALL
SELECT 'ALL', COUNT(*), CAST(ROUND(SUM(estimated_impact), 2) AS DECIMAL(18,2)),
       COUNT(*) FILTER (WHERE recoverable) FROM anomaly_labels
