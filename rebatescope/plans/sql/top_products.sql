WITH p AS (
  SELECT ndc11, manufacturer, CAST(ROUND(SUM(expected_rebate), 2) AS DECIMAL(18,2)) AS expected
  FROM rebate_invoices GROUP BY 1, 2
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY expected DESC NULLS LAST, ndc11, manufacturer) AS INTEGER) AS rank,
       ndc11, manufacturer, CONCAT_WS(' / ', ndc11, manufacturer) AS label, expected
FROM p ORDER BY rank LIMIT 20
