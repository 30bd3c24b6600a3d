WITH l AS (
  SELECT *, expected_rebate - COALESCE(actual_rebate, 0) AS score FROM rebate_invoices
  WHERE expected_rebate > 0 AND REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), m AS (
  SELECT l.invoice_id, COUNT(*) AS c, SUM(a.estimated_impact) AS imp FROM l JOIN anomaly_labels a
    ON a.ndc11 <> '' AND a.ndc11 = l.ndc11 AND a.client_id = l.client_id AND a.quarter = l.invoice_quarter
   AND (LOWER(TRIM(COALESCE(a.channel, ''))) = '' OR LOWER(TRIM(a.channel)) = LOWER(TRIM(l.channel)))
  GROUP BY 1
), s AS (
  SELECT l.invoice_id, l.score, m.c IS NOT NULL AS hit, COALESCE(m.imp, 0) AS imp,
         ROW_NUMBER() OVER (ORDER BY l.score DESC NULLS LAST, l.invoice_id) AS rk
  FROM l LEFT JOIN m ON m.invoice_id = l.invoice_id
), t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE hit) AS p, SUM(imp) AS ti FROM s), k AS (SELECT UNNEST([10, 25, 50, 100]) AS k), d AS (
  SELECT k.k, COUNT(s.invoice_id) FILTER (WHERE s.hit) AS det, MAX(t.p) AS p FROM k CROSS JOIN t LEFT JOIN s ON s.rk <= k.k
  GROUP BY k.k
)
SELECT k::INTEGER AS k, det::BIGINT AS detected, (k - det)::BIGINT AS false_positives, (p - det)::BIGINT AS missed,
       det / k::DOUBLE AS precision, COALESCE(det / NULLIF(p, 0)::DOUBLE, 0) AS recall
FROM d
