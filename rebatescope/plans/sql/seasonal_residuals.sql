WITH s AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3
), t AS (
  SELECT a.ndc11, a.client_id, a.quarter, a.qidx, a.actual AS value, CAST(SUBSTR(a.quarter, 7, 1) AS INTEGER) AS qoy,
         (m2.actual + 2 * m1.actual + 2 * a.actual + 2 * p1.actual + p2.actual) / 8.0 AS trend
  FROM s a
  LEFT JOIN s m2 ON m2.ndc11 = a.ndc11 AND m2.client_id = a.client_id AND m2.qidx = a.qidx - 2
  LEFT JOIN s m1 ON m1.ndc11 = a.ndc11 AND m1.client_id = a.client_id AND m1.qidx = a.qidx - 1
  LEFT JOIN s p1 ON p1.ndc11 = a.ndc11 AND p1.client_id = a.client_id AND p1.qidx = a.qidx + 1
  LEFT JOIN s p2 ON p2.ndc11 = a.ndc11 AND p2.client_id = a.client_id AND p2.qidx = a.qidx + 2
), sm AS (
  SELECT ndc11, client_id, qoy, AVG(value - trend) AS m FROM t GROUP BY 1, 2, 3
), sc AS (
  SELECT *, m - AVG(m) OVER (PARTITION BY ndc11, client_id) AS seasonal FROM sm
), r AS (
  SELECT t.*, sc.seasonal, t.value - t.trend - sc.seasonal AS residual
  FROM t LEFT JOIN sc USING (ndc11, client_id, qoy)
), f AS (
  SELECT *, STDDEV_SAMP(residual) OVER (PARTITION BY ndc11, client_id) AS sd,
         COUNT(residual) OVER (PARTITION BY ndc11, client_id) AS c FROM r
)
SELECT ndc11, client_id, quarter, value, trend, seasonal, residual,
       CASE WHEN c >= 2 THEN COALESCE(ABS(residual) > 3 * sd, FALSE) ELSE FALSE END AS flag FROM f
