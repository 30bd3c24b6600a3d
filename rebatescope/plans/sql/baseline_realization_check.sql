WITH hit AS (
  SELECT DISTINCT i.invoice_id FROM rebate_invoices i JOIN anomaly_labels l
    ON l.ndc11 <> '' AND l.ndc11 = i.ndc11 AND l.client_id = i.client_id AND l.quarter = i.invoice_quarter
   AND (LOWER(TRIM(COALESCE(l.channel, ''))) = '' OR LOWER(TRIM(l.channel)) = LOWER(TRIM(i.channel)))
), u AS (
  SELECT * FROM rebate_invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM hit)
), a AS (
  SELECT COUNT(*) FILTER (WHERE expected_rebate > 0) AS lines,
         COUNT(*) FILTER (WHERE expected_rebate > 0 AND COALESCE(actual_rebate, 0) / expected_rebate BETWEEN 0.90 AND 1.10) AS in_band,
         COUNT(*) FILTER (WHERE invoiced_utilization > 0 AND expected_rebate = 0) AS zero_rebate_lines
  FROM u
)
SELECT lines::BIGINT AS lines, in_band::BIGINT AS in_band, in_band / NULLIF(lines, 0)::DOUBLE AS share,
       zero_rebate_lines::BIGINT AS zero_rebate_lines,
       COALESCE(in_band / NULLIF(lines, 0)::DOUBLE > 0.95 AND zero_rebate_lines < 20, FALSE) AS passed
FROM a
