WITH l AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, LOWER(TRIM(channel)) AS ch,
         COALESCE(expected_rebate, 0) AS e, COALESCE(actual_rebate, 0) AS a
  FROM rebate_invoices WHERE LOWER(TRIM(channel)) IN ('specialty', 'retail')
), g AS (
  SELECT ndc11, client_id, quarter, SUM(e) FILTER (WHERE ch = 'specialty') AS se, SUM(a) FILTER (WHERE ch = 'specialty') AS sa,
         SUM(e) FILTER (WHERE ch = 'retail') AS re, SUM(a) FILTER (WHERE ch = 'retail') AS ra
  FROM l GROUP BY 1, 2, 3
)
SELECT 'CHANNEL_OMISSION' AS pattern, ndc11, client_id, quarter, CAST(ROUND(se - sa, 2) AS DECIMAL(18,2)) AS estimated_gap
FROM g WHERE se > 0 AND re > 0 AND sa / se <= 0.05 AND ra / re >= 0.80
