WITH s AS (
  SELECT * FROM (SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3) WHERE value IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ndc11, client_id ORDER BY qidx) AS i,
         COUNT(*) OVER (PARTITION BY ndc11, client_id) AS n FROM s
), c AS (
  SELECT a.ndc11, a.client_id, k.i AS k, a.n,
         SUM(CASE WHEN a.i <= k.i THEN a.value END) / k.i AS mb,
         SUM(CASE WHEN a.i > k.i THEN a.value END) / (a.n - k.i) AS ma
  FROM r a JOIN r k ON k.ndc11 = a.ndc11 AND k.client_id = a.client_id
  WHERE a.n >= 4 AND k.i >= 2 AND a.n - k.i >= 2
  GROUP BY a.ndc11, a.client_id, k.i, a.n
), e AS (
  SELECT c.*, SUM(CASE WHEN a.i <= c.k THEN (a.value - c.mb) ^ 2 ELSE (a.value - c.ma) ^ 2 END) AS sse
  FROM c JOIN r a ON a.ndc11 = c.ndc11 AND a.client_id = c.client_id
  GROUP BY ALL
), b AS (
  SELECT * FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, client_id ORDER BY ROUND(sse, 9), k) = 1
)
SELECT b.ndc11, b.client_id, r.quarter AS change_quarter, b.mb AS mean_before, b.ma AS mean_after,
       b.ma - b.mb AS shift, b.n::INTEGER AS points
FROM b JOIN r ON r.ndc11 = b.ndc11 AND r.client_id = b.client_id AND r.i = b.k + 1
