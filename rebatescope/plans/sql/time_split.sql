WITH l AS (
  SELECT invoice_id, MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), (CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1) * 3 + 1, 1) AS d
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
)
SELECT invoice_id, CASE WHEN d < DATE '2025-01-01' THEN 'train' WHEN d < DATE '2025-07-01' THEN 'validate' ELSE 'test' END AS split FROM l
