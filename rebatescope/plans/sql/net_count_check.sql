WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), n AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         COUNT(*) FILTER (WHERE claim_status = 'paid') - COUNT(*) FILTER (WHERE claim_status = 'reversed') AS net
  FROM c GROUP BY 1, 2, 3
), i AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(utilization_count) AS inv FROM rebate_invoices GROUP BY 1, 2, 3
), j AS (
  SELECT COALESCE(n.ndc11, i.ndc11) AS ndc11, COALESCE(n.client_id, i.client_id) AS client_id,
         COALESCE(n.quarter, i.quarter) AS quarter, COALESCE(n.net, 0)::BIGINT AS net_claims,
         COALESCE(i.inv, 0)::BIGINT AS invoiced_count
  FROM n FULL OUTER JOIN i ON n.ndc11 = i.ndc11 AND n.client_id = i.client_id AND n.quarter = i.quarter
)
SELECT *, (invoiced_count - net_claims)::BIGINT AS diff, ABS(invoiced_count - net_claims) < 10 AS passed FROM j
