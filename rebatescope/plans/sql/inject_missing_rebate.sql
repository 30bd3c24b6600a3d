WITH k AS (
  SELECT ndc11, client_id, invoice_quarter, SUM(expected_rebate) AS e, ARG_MIN(manufacturer, invoice_id) AS m
  FROM rebate_invoices GROUP BY 1, 2, 3
), c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'missing_rebate', ndc11, client_id, invoice_quarter)), 1, 13))::BIGINT AS h
  FROM k WHERE e > 0 ORDER BY h, ndc11, client_id, invoice_quarter LIMIT 5
), d AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
)
SELECT c.ndc11, c.client_id, c.invoice_quarter AS quarter, 'ndc_group_quarter' AS entity_type,
       'MISSING_REBATE' AS anomaly_type, TRUE AS recoverable, c.e AS estimated_impact, c.m AS manufacturer,
       COALESCE(d.brand_family, '') AS brand_family, '' AS channel,
       'Manufacturer did not pay the rebate owed for this product, client and quarter' AS root_cause
FROM c LEFT JOIN d ON d.ndc11 = c.ndc11
