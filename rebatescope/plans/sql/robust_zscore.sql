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
), med AS (
  SELECT brand_family, quarter, QUANTILE_CONT(value, 0.5) AS median FROM p GROUP BY 1, 2
), mad AS (
  SELECT p.brand_family, p.quarter, QUANTILE_CONT(ABS(p.value - m.median), 0.5) AS mad
  FROM p JOIN med m ON m.brand_family IS NOT DISTINCT FROM p.brand_family AND m.quarter = p.quarter GROUP BY 1, 2
), z AS (
  SELECT p.*, m.median, a.mad, CASE WHEN a.mad <> 0 THEN 0.6745 * (p.value - m.median) / a.mad END AS z
  FROM p JOIN med m ON m.brand_family IS NOT DISTINCT FROM p.brand_family AND m.quarter = p.quarter
  JOIN mad a ON a.brand_family IS NOT DISTINCT FROM p.brand_family AND a.quarter = p.quarter
)
SELECT ndc11, client_id, quarter, brand_family, value, median, mad, z, COALESCE(z < -3, FALSE) AS flag FROM z
