WITH l AS (
  SELECT expected_rebate - COALESCE(actual_rebate, 0) AS gap,
         LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS qe
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), b AS (
  SELECT gap, DATEDIFF('day', DATE '2026-06-30', CAST(qe + INTERVAL 24 MONTH AS DATE)) AS d FROM l WHERE gap > 0
)
SELECT CASE WHEN d < 0 THEN 'expired' WHEN d < 30 THEN 'under_1_month' WHEN d < 90 THEN '1_to_3_months'
            WHEN d < 180 THEN '3_to_6_months' ELSE 'over_6_months' END AS bucket,
       COUNT(*) AS lines, CAST(ROUND(SUM(gap), 2) AS DECIMAL(18,2)) AS dollars,
       CASE WHEN d < 0 THEN 'expired' WHEN d < 30 THEN 'under_1_month' WHEN d < 90 THEN '1_to_3_months'
            WHEN d < 180 THEN '3_to_6_months' ELSE 'over_6_months' END = 'under_1_month' AS urgent
FROM b GROUP BY 1
