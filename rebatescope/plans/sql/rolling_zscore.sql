WITH s AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3
), w AS (
  SELECT *, AVG(value) OVER f AS m, STDDEV_SAMP(value) OVER f AS sd, COUNT(value) OVER f AS c FROM s
  WINDOW f AS (PARTITION BY ndc11, client_id ORDER BY qidx ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT ndc11, client_id, quarter, value, CASE WHEN c >= 2 AND sd <> 0 THEN (value - m) / sd END AS z FROM w
