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
), m AS (
  SELECT *, AVG(CASE WHEN i <= 4 THEN value END) OVER (PARTITION BY ndc11, client_id) AS mu,
         LIST(value::DOUBLE) OVER (PARTITION BY ndc11, client_id ORDER BY qidx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
  FROM r WHERE n >= 4
), c AS (
  SELECT *, LIST_REDUCE(h, lambda acc, x: 0.2 * x + 0.8 * acc, mu::DOUBLE) AS ewma,
         LIST_REDUCE(h, lambda acc, x: GREATEST(0.0, acc + (mu - x) - 0.05), 0.0::DOUBLE) AS cusum
  FROM m
)
SELECT ndc11, client_id, quarter, value, ewma, cusum, ewma < mu - 0.15 AS ewma_alarm, cusum > 0.3 AS cusum_alarm FROM c
