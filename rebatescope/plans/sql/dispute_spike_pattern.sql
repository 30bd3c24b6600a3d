WITH s AS (
  SELECT manufacturer, ndc11, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(disputed_rebate) AS disputed, SUM(disputed_rebate) / NULLIF(SUM(expected_rebate), 0) AS rate,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]') GROUP BY 1, 2, 3
), h AS (
  SELECT a.manufacturer, a.ndc11, a.quarter, a.expected, a.disputed, a.rate,
         LIST(b.rate) FILTER (WHERE b.rate IS NOT NULL) AS hist
  FROM s a LEFT JOIN s b ON b.manufacturer = a.manufacturer AND b.ndc11 = a.ndc11 AND b.qidx < a.qidx
  GROUP BY ALL
), m AS (
  SELECT *, LIST_MEDIAN(hist) AS med, LEN(hist) AS c FROM h
), d AS (
  SELECT *, LIST_MEDIAN(LIST_TRANSFORM(hist, lambda x: ABS(x - med))) AS mad FROM m
)
SELECT 'DISPUTE_SPIKE' AS pattern, manufacturer, ndc11, CAST(NULL AS VARCHAR) AS client_id, quarter, rate,
       CAST(ROUND(disputed - med * expected, 2) AS DECIMAL(18,2)) AS estimated_gap
FROM d
WHERE c >= 4 AND rate > 0 AND ((mad > 0 AND (rate - med) / mad > 4) OR (mad = 0 AND rate > med))
