WITH l AS (
  SELECT *, GREATEST(expected_rebate - COALESCE(actual_rebate, 0), 0) AS leak FROM rebate_invoices
  WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), q AS (SELECT invoice_quarter AS member, SUM(leak) AS l FROM l GROUP BY 1)
SELECT 'quarter' AS dimension, member, CAST(NULL AS INTEGER) AS rank, CAST(ROUND(l, 2) AS DECIMAL(18,2)) AS leakage,
       CAST(ROUND(SUM(l) OVER (PARTITION BY SUBSTR(member, 1, 4) ORDER BY member), 2) AS DECIMAL(18,2)) AS ytd
FROM q
UNION ALL
SELECT * FROM (
  SELECT 'manufacturer', member, CAST(ROW_NUMBER() OVER (ORDER BY l DESC, member) AS INTEGER) AS rank,
         CAST(ROUND(l, 2) AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2))
  FROM (SELECT manufacturer AS member, SUM(leak) AS l FROM l GROUP BY 1)) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'client', member, CAST(ROW_NUMBER() OVER (ORDER BY l DESC, member) AS INTEGER) AS rank,
         CAST(ROUND(l, 2) AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2))
  FROM (SELECT client_id AS member, SUM(leak) AS l FROM l GROUP BY 1)) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'ndc', member, CAST(ROW_NUMBER() OVER (ORDER BY l DESC, member) AS INTEGER) AS rank,
         CAST(ROUND(l, 2) AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2))
  FROM (SELECT ndc11 AS member, SUM(leak) AS l FROM l GROUP BY 1)) WHERE rank <= 10
