WITH l AS (
  SELECT *, expected_rebate - COALESCE(actual_rebate, 0) AS score FROM rebate_invoices
  WHERE expected_rebate > 0 AND REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), top AS (SELECT * FROM l ORDER BY score DESC NULLS LAST, invoice_id LIMIT 50)
SELECT a.anomaly_type, COUNT(DISTINCT top.invoice_id) AS hits, SUM(a.estimated_impact) AS impact
FROM top JOIN anomaly_labels a
  ON a.ndc11 <> '' AND a.ndc11 = top.ndc11 AND a.client_id = top.client_id AND a.quarter = top.invoice_quarter
 AND (LOWER(TRIM(COALESCE(a.channel, ''))) = '' OR LOWER(TRIM(a.channel)) = LOWER(TRIM(top.channel)))
GROUP BY a.anomaly_type
