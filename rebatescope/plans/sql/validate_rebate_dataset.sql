WITH nd AS (SELECT DISTINCT ndc11 FROM rx_claims WHERE ndc11 IS NOT NULL),
cs AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE claim_id IS NULL OR ndc11 IS NULL OR group_id IS NULL) AS nk,
              COUNT(*) FILTER (WHERE fill_date > DATE '2025-12-31') AS fut FROM rx_claims),
iv AS (SELECT COUNT(*) AS n,
              COUNT(*) FILTER (WHERE invoice_quarter IS NULL OR manufacturer IS NULL OR ndc11 IS NULL OR client_id IS NULL) AS nk,
              COUNT(*) - COUNT(DISTINCT (invoice_quarter, manufacturer, ndc11, client_id, channel)) AS dup,
              COUNT(*) FILTER (WHERE expected_rebate < 0) AS en, COUNT(*) FILTER (WHERE actual_rebate < 0) AS an,
              COUNT(*) FILTER (WHERE paid_rebate > actual_rebate + 0.01) AS po,
              COUNT(*) FILTER (WHERE disputed_rebate > actual_rebate + 0.01) AS dov,
              COUNT(*) FILTER (WHERE invoiced_utilization <= 0) AS up FROM rebate_invoices),
q AS (SELECT ndc11, group_id AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS invoice_quarter,
             SUM(quantity) AS claimed FROM rx_claims GROUP BY 1, 2, 3),
rec AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE ABS(i.invoiced_utilization - q.claimed) > ABS(q.claimed) * 0.01 + 0.01) AS bad
        FROM rebate_invoices i JOIN q USING (ndc11, client_id, invoice_quarter)),
tot AS (SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS e, SUM(actual_rebate) AS a, COUNT(*) AS r
        FROM rebate_invoices GROUP BY 1, 2, 3),
lab AS (SELECT l.anomaly_type, l.estimated_impact, t.e, t.a, t.r FROM anomaly_labels l
        LEFT JOIN tot t ON t.ndc11 = l.ndc11 AND t.client_id = l.client_id AND t.quarter = l.quarter),
lc AS (SELECT COUNT(*) AS labels,
              COUNT(*) FILTER (WHERE anomaly_type = 'MISSING_REBATE') AS mn,
              COUNT(*) FILTER (WHERE anomaly_type = 'MISSING_REBATE' AND NOT COALESCE(e > 0 AND a = 0, FALSE)) AS mf,
              COUNT(*) FILTER (WHERE anomaly_type = 'REBATE_YIELD_COLLAPSE') AS cn,
              COUNT(*) FILTER (WHERE anomaly_type = 'REBATE_YIELD_COLLAPSE' AND NOT (r IS NOT NULL AND (e <= 0 OR COALESCE(a / NULLIF(e, 0) <= 0.80, FALSE)))) AS cf,
              COUNT(*) FILTER (WHERE anomaly_type = 'UNIT_CONVERSION_ERROR') AS un,
              COUNT(*) FILTER (WHERE anomaly_type = 'UNIT_CONVERSION_ERROR' AND NOT (r IS NOT NULL AND COALESCE(estimated_impact > 0, FALSE))) AS uf
       FROM lab),
checks AS (
  SELECT 'claim_ndc_in_drugs' AS "check", (SELECT COUNT(*) FROM nd) AS n_checked,
         (SELECT COUNT(*) FROM nd WHERE ndc11 NOT IN (SELECT ndc11 FROM drugs WHERE ndc11 IS NOT NULL)) AS n_failed
  UNION ALL SELECT 'claim_null_keys', n, nk FROM cs
  UNION ALL SELECT 'invoice_null_keys', n, nk FROM iv
  UNION ALL SELECT 'invoice_duplicates', n, dup FROM iv
  UNION ALL SELECT 'expected_negative', n, en FROM iv
  UNION ALL SELECT 'actual_negative', n, an FROM iv
  UNION ALL SELECT 'paid_over_actual', n, po FROM iv
  UNION ALL SELECT 'disputed_over_actual', n, dov FROM iv
  UNION ALL SELECT 'utilization_not_positive', n, up FROM iv
  UNION ALL SELECT 'future_claims', n, fut FROM cs
  UNION ALL SELECT 'utilization_reconciles', n, bad FROM rec
  UNION ALL SELECT 'missing_rebate_labels', mn, mf FROM lc WHERE labels > 0
  UNION ALL SELECT 'collapse_labels', cn, cf FROM lc WHERE labels > 0
  UNION ALL SELECT 'unit_error_labels', un, uf FROM lc WHERE labels > 0
)
SELECT "check", n_failed = 0 AS passed, n_checked::BIGINT AS n_checked, n_failed::BIGINT AS n_failed FROM checks
