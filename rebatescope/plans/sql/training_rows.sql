WITH l AS (
  SELECT invoice_id, invoice_quarter, ndc11, utilization_count,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qi,
         MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), (CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1) * 3 + 1, 1) AS qs
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), d AS (SELECT ndc11, MIN(launch_date) AS fl FROM drugs GROUP BY 1)
SELECT l.invoice_id, l.invoice_quarter FROM l JOIN d ON d.ndc11 = l.ndc11
WHERE l.qi BETWEEN 2023 * 4 AND 2024 * 4 + 3 AND l.utilization_count >= 10 AND d.fl <= CAST(l.qs - INTERVAL 6 MONTH AS DATE)
