WITH l AS (
  SELECT invoice_id, ndc11, client_id, invoice_quarter, channel,
         COALESCE(actual_rebate, 0) / (expected_rebate + 1e-9) AS realization
  FROM rebate_invoices WHERE expected_rebate > 0
), c AS (
  SELECT *, realization - LAG(realization) OVER (PARTITION BY ndc11, client_id
            ORDER BY invoice_quarter, channel NULLS FIRST, invoice_id) AS change FROM l
)
SELECT invoice_id, ndc11, client_id, invoice_quarter, realization, change
FROM c WHERE change IS NOT NULL ORDER BY change, invoice_id LIMIT 8
