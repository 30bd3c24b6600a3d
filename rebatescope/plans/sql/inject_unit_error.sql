WITH dl AS (
  SELECT ndc11, brand_family, specialty_flag FROM drugs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), sp AS (
  SELECT i.* FROM rebate_invoices i JOIN dl ON dl.ndc11 = i.ndc11 WHERE i.expected_rebate > 0 AND dl.specialty_flag
), cand AS (
  SELECT * FROM sp WHERE (SELECT COUNT(*) FROM sp) >= 2
  UNION ALL
  SELECT * FROM rebate_invoices WHERE expected_rebate > 0 AND (SELECT COUNT(*) FROM sp) < 2
), c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'unit_error', COALESCE(CAST(invoice_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT AS hh FROM cand ORDER BY hh, invoice_id LIMIT 2
)
SELECT invoice_id, invoiced_utilization / 10.0 AS invoiced_utilization, expected_rebate / 10.0 AS expected_rebate,
       actual_rebate / 10.0 AS actual_rebate, actual_rebate / 10.0 AS paid_rebate, disputed_rebate,
       expected_rebate - expected_rebate / 10.0 AS estimated_impact
FROM c
