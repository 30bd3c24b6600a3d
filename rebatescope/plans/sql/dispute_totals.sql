WITH d AS (
  SELECT ndc11, brand_family FROM drugs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
)
SELECT i.manufacturer, d.brand_family, i.invoice_quarter AS quarter,
       CAST(ROUND(SUM(i.disputed_rebate), 2) AS DECIMAL(18,2)) AS disputed, COUNT(*) AS lines
FROM rebate_invoices i LEFT JOIN d ON d.ndc11 = i.ndc11
WHERE i.disputed_rebate > 0
GROUP BY 1, 2, 3
