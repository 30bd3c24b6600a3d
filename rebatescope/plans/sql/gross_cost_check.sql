WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), g AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(gross_drug_cost) AS claims_gross
  FROM c WHERE claim_status = 'paid' GROUP BY 1, 2, 3
), i AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(gross_cost) AS invoiced_gross FROM rebate_invoices GROUP BY 1, 2, 3
)
SELECT g.ndc11, g.client_id, g.quarter, g.claims_gross, i.invoiced_gross, i.invoiced_gross - g.claims_gross AS diff,
       ABS(i.invoiced_gross - g.claims_gross) < GREATEST(0.01 * g.claims_gross, 100) AS passed
FROM g JOIN i ON g.ndc11 = i.ndc11 AND g.client_id = i.client_id AND g.quarter = i.quarter
