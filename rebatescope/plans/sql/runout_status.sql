WITH q AS (
  SELECT DISTINCT invoice_quarter AS quarter FROM rebate_invoices
  WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), e AS (
  SELECT quarter, LAST_DAY(MAKE_DATE(CAST(SUBSTR(quarter, 1, 4) AS INTEGER), CAST(SUBSTR(quarter, 7, 1) AS INTEGER) * 3, 1)) AS quarter_end
  FROM q
)
SELECT quarter, quarter_end, CAST(quarter_end + INTERVAL 6 MONTH AS DATE) AS final_from,
       CASE WHEN CAST(quarter_end + INTERVAL 6 MONTH AS DATE) <= DATE '2026-03-31' THEN 'FINAL' ELSE 'RUNOUT' END AS status
FROM e
