WITH s AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3
), d AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), p AS (
  SELECT s.*, d.brand_family FROM s JOIN d ON d.ndc11 = s.ndc11 WHERE s.value IS NOT NULL
), g AS (
  SELECT *, AVG(value) OVER b AS m, STDDEV_SAMP(value) OVER b AS sd, COUNT(*) OVER b AS c FROM p
  WINDOW b AS (PARTITION BY brand_family, quarter)
), z AS (
  SELECT *, CASE WHEN c >= 2 AND sd <> 0 THEN (value - m) / sd END AS z FROM g
)
SELECT ndc11, client_id, quarter, brand_family, value, z, COALESCE(ABS(z) > 3, FALSE) AS flag FROM z
