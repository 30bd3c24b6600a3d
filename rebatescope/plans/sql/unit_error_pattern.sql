WITH vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(quantity) AS claimed
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), d AS (
  SELECT ndc11, package_size FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT i.invoice_id, i.ndc11, i.client_id, i.invoice_quarter AS quarter, i.expected_rebate,
         CASE WHEN v.claimed > 0 THEN i.invoiced_utilization / v.claimed END AS ratio, d.package_size AS ps
  FROM rebate_invoices i
  LEFT JOIN vol v ON v.ndc11 = i.ndc11 AND v.client_id = i.client_id AND v.quarter = i.invoice_quarter
  LEFT JOIN d ON d.ndc11 = i.ndc11
  WHERE REGEXP_FULL_MATCH(i.invoice_quarter, '[0-9]{4}-Q[1-4]')
), f AS (
  SELECT l.*, f.factor FROM l, (
    SELECT UNNEST([0.01, 0.1, 10.0, 100.0]) AS factor) f
  UNION ALL
  SELECT l.*, l.ps FROM l WHERE l.ps IS NOT NULL AND l.ps <> 1 AND l.ps <> 0
  UNION ALL
  SELECT l.*, 1.0 / l.ps FROM l WHERE l.ps IS NOT NULL AND l.ps <> 1 AND l.ps <> 0
), b AS (
  SELECT * FROM f WHERE ratio IS NOT NULL AND ABS(ratio - factor) <= 0.05 * factor
  QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY ABS(ratio - factor)) = 1
)
SELECT invoice_id, 'UNIT_ERROR' AS pattern, ndc11, client_id, quarter, ratio, factor,
       CAST(ROUND(GREATEST(0, expected_rebate / ratio - expected_rebate), 2) AS DECIMAL(18,2)) AS estimated_gap
FROM b
