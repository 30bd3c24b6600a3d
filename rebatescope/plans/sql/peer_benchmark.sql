WITH s AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3
), d AS (
  SELECT ndc11, gpi_class FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), p AS (
  SELECT s.*, d.gpi_class FROM s JOIN d ON d.ndc11 = s.ndc11 WHERE s.value IS NOT NULL
), q AS (
  SELECT gpi_class, quarter, QUANTILE_CONT(value, 0.5) AS peer_median, QUANTILE_CONT(value, 0.05) AS peer_p05
  FROM p GROUP BY 1, 2
)
SELECT p.ndc11, p.client_id, p.quarter, p.gpi_class, p.value, q.peer_median, q.peer_p05,
       p.value / NULLIF(q.peer_median, 0) AS ratio, p.value < q.peer_p05 AS below_p05
FROM p JOIN q USING (gpi_class, quarter)
