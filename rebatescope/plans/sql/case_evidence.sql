WITH top AS (
WITH lines AS (
  SELECT i.*, (i.ndc11 IN (SELECT ndc11 FROM drugs WHERE ndc11 IS NOT NULL)) AS known
  FROM rebate_invoices i WHERE i.expected_rebate > 0
), hits AS (
  SELECT invoice_id, invoice_quarter, manufacturer, ndc11, client_id, channel,
         'MISSING_REBATE' AS anomaly_type, expected_rebate AS impact
  FROM lines WHERE actual_rebate = 0 AND known
  UNION ALL
  SELECT invoice_id, invoice_quarter, manufacturer, ndc11, client_id, channel,
         'UNMAPPED_NDC', expected_rebate FROM lines WHERE NOT known
  UNION ALL
  SELECT invoice_id, invoice_quarter, manufacturer, ndc11, client_id, channel,
         'REBATE_YIELD_COLLAPSE', expected_rebate - actual_rebate
  FROM lines WHERE actual_rebate / expected_rebate < 0.5 AND actual_rebate > 0 AND expected_rebate > 10
  UNION ALL
  SELECT invoice_id, invoice_quarter, manufacturer, ndc11, client_id, channel,
         'DISPUTE_SPIKE', disputed_rebate FROM lines WHERE disputed_rebate > 0
)
SELECT invoice_id, invoice_quarter, manufacturer, ndc11, client_id, channel, anomaly_type,
       CAST(ROUND(impact, 2) AS DECIMAL(18,2)) AS impact
FROM hits
ORDER BY CAST(ROUND(impact, 2) AS DECIMAL(18,2)) DESC, invoice_id, anomaly_type
LIMIT 100
), cases AS (
  SELECT DISTINCT invoice_id, ndc11, client_id, invoice_quarter FROM top
), c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), j AS (
  SELECT k.invoice_id, c.claim_id, c.fill_date, c.quantity, c.gross_drug_cost, c.claim_status,
         ROW_NUMBER() OVER (PARTITION BY k.invoice_id ORDER BY c.gross_drug_cost DESC NULLS LAST, c.claim_id) AS rank
  FROM cases k JOIN c ON c.ndc11 = k.ndc11 AND UPPER(TRIM(c.group_id)) = k.client_id
   AND CONCAT(YEAR(c.fill_date), '-Q', QUARTER(c.fill_date)) = k.invoice_quarter
)
SELECT invoice_id, rank::INTEGER AS rank, claim_id, fill_date, quantity, gross_drug_cost, claim_status FROM j WHERE rank <= 5
