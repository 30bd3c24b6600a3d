WITH c AS (
  SELECT *, COUNT(*) OVER (PARTITION BY ndc11, client_id, invoice_quarter) AS reviews FROM case_outcomes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, client_id, invoice_quarter ORDER BY ts DESC, outcome_id DESC) = 1
), m AS (
  SELECT c.*, COALESCE((SELECT MIN(i.manufacturer) FROM rebate_invoices i WHERE i.ndc11 = c.ndc11 AND i.client_id = c.client_id
                        AND i.invoice_quarter = c.invoice_quarter), 'UNKNOWN') AS manufacturer FROM c
), d AS (
  SELECT 'total' AS dimension, 'ALL' AS member, * FROM m UNION ALL SELECT 'manufacturer', manufacturer, * FROM m
  UNION ALL SELECT 'client', client_id, * FROM m UNION ALL SELECT 'quarter', invoice_quarter, * FROM m
)
SELECT dimension, member, COUNT(*) AS cases, SUM(reviews)::BIGINT AS reviews, COUNT(dispute_status) AS disputes,
       COALESCE(SUM(recovered_amount), 0) AS recovered,
       100.0 * COALESCE(SUM(reviews) FILTER (WHERE decision = 'INVALID'), 0)::DOUBLE AS wasted_review_cost,
       COALESCE(SUM(recovered_amount), 0) - 100 * SUM(reviews)::DOUBLE - 2000 * COUNT(dispute_status) AS net_value
FROM d GROUP BY 1, 2
