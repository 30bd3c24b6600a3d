WITH pc AS (
  SELECT ndc11, client_id, invoice_quarter, COUNT(DISTINCT analyst_id) AS a, COUNT(DISTINCT decision) AS d
  FROM case_outcomes GROUP BY 1, 2, 3
), l AS (
  SELECT *, expected_rebate - COALESCE(actual_rebate, 0) AS gap,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS q
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), top AS (
  SELECT * FROM l WHERE gap > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_quarter ORDER BY gap DESC, invoice_id) <= 50
), pairs AS (SELECT DISTINCT ndc11, client_id, q, invoice_quarter FROM top),
stab AS (
  SELECT p.invoice_quarter, AVG(CASE WHEN x.ndc11 IS NOT NULL THEN 1.0 ELSE 0.0 END) AS value
  FROM pairs p LEFT JOIN (SELECT DISTINCT ndc11, client_id, q FROM pairs) x
    ON x.ndc11 = p.ndc11 AND x.client_id = p.client_id AND x.q = p.q - 1
  GROUP BY 1
), fl AS (
  SELECT l.*, COALESCE((expected_rebate > 1000 AND COALESCE(actual_rebate, 0) = 0)
                       OR COALESCE(actual_rebate, 0) / NULLIF(expected_rebate, 0) < 0.75, FALSE) AS r,
         l.invoice_id IN (SELECT invoice_id FROM top) AS qu
  FROM l
)
SELECT 'reviewer_agreement' AS metric, 'all' AS dimension, AVG(CASE WHEN d = 1 THEN 1.0 ELSE 0.0 END) AS value FROM pc WHERE a >= 2
UNION ALL SELECT 'queue_stability', invoice_quarter, value FROM stab
UNION ALL SELECT 'concentration', 'manufacturer', MAX(g) / SUM(g) FROM (SELECT manufacturer, SUM(gap) AS g FROM top GROUP BY 1)
UNION ALL SELECT 'concentration', 'client_id', MAX(g) / SUM(g) FROM (SELECT client_id, SUM(gap) AS g FROM top GROUP BY 1)
UNION ALL SELECT 'rule_queue_overlap', 'all', COUNT(*) FILTER (WHERE r AND qu) / NULLIF(COUNT(*) FILTER (WHERE r OR qu), 0)::DOUBLE FROM fl
