WITH s AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3
), l AS (
  SELECT a.ndc11, a.client_id, a.quarter, a.actual AS value, p.actual AS pq, y.actual AS py
  FROM s a LEFT JOIN s p ON p.ndc11 = a.ndc11 AND p.client_id = a.client_id AND p.qidx = a.qidx - 1
           LEFT JOIN s y ON y.ndc11 = a.ndc11 AND y.client_id = a.client_id AND y.qidx = a.qidx - 4
), c AS (
  SELECT *, (value - pq) / NULLIF(pq, 0) AS qoq, (value - py) / NULLIF(py, 0) AS yoy FROM l
)
SELECT ndc11, client_id, quarter, value, qoq, yoy, COALESCE(qoq < -0.5, FALSE) AS qoq_drop,
       COALESCE(yoy < -0.5, FALSE) AS yoy_drop FROM c
