WITH l AS (
  SELECT ndc11, client_id, CAST(LEFT(invoice_quarter, 4) AS INTEGER) * 4 + CAST(RIGHT(invoice_quarter, 1) AS INTEGER) - 1 AS q,
         SUM(invoiced_utilization) AS u, SUM(expected_rebate) AS e, SUM(COALESCE(actual_rebate, 0)) AS a
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '\d{4}-Q[1-4]') GROUP BY ALL
), p AS (
  SELECT COALESCE(c.client_id, o.client_id) AS client_id, COALESCE(c.q, o.q + 1) AS q, c.u, c.e, c.a, o.u AS u0, o.e AS e0, o.a AS a0,
         c.a IS NOT NULL AND o.a IS NOT NULL AS kept, COALESCE(c.u > 0 AND c.e > 0 AND o.u > 0 AND o.e > 0, FALSE) AS whole
  FROM l c FULL JOIN l o ON o.ndc11 = c.ndc11 AND o.client_id = c.client_id AND o.q = c.q - 1
)
SELECT client_id, CONCAT(q // 4, '-Q', q % 4 + 1) AS quarter, ROUND(COALESCE(SUM(a), 0), 2) AS rebate, ROUND(COALESCE(SUM(a0), 0), 2) AS previous_rebate,
       ROUND(COALESCE(SUM((u - u0) * a0 / u0) FILTER (kept AND whole), 0), 2) AS volume,
       ROUND(COALESCE(SUM((e / u - e0 / u0) * u * a0 / e0) FILTER (kept AND whole), 0), 2) AS rate,
       ROUND(COALESCE(SUM(a - e * a0 / e0) FILTER (kept AND whole), 0), 2) AS realization,
       ROUND(COALESCE(SUM(a) FILTER (a0 IS NULL), 0), 2) AS started, ROUND(COALESCE(-SUM(a0) FILTER (a IS NULL), 0), 2) AS stopped,
       ROUND(COALESCE(SUM(a - a0) FILTER (kept AND NOT whole), 0), 2) AS other
FROM p WHERE q > (SELECT MIN(q) FROM l) AND q <= (SELECT MAX(q) FROM l) GROUP BY client_id, q
