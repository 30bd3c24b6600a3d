WITH dl AS (
  SELECT ndc11, brand_family, specialty_flag FROM drugs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT i.*, dl.brand_family FROM rebate_invoices i LEFT JOIN dl ON dl.ndc11 = i.ndc11
), g AS (
  SELECT DISTINCT manufacturer, brand_family, invoice_quarter FROM l WHERE actual_rebate > 0
), c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'dispute_spike', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(invoice_quarter AS VARCHAR), CHR(0)))), 1, 13))::BIGINT AS hh FROM g
  ORDER BY hh, manufacturer, brand_family, invoice_quarter LIMIT 3
)
SELECT c.manufacturer, c.brand_family, c.invoice_quarter AS quarter, 'DISPUTE_SPIKE' AS anomaly_type,
       SUM(l.actual_rebate * 0.5) AS estimated_impact
FROM c JOIN l ON l.manufacturer = c.manufacturer AND l.brand_family IS NOT DISTINCT FROM c.brand_family
            AND l.invoice_quarter = c.invoice_quarter AND l.actual_rebate IS NOT NULL
GROUP BY 1, 2, 3
