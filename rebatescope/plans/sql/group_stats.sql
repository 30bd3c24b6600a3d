WITH c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
)
SELECT LOWER(TRIM(channel)) AS channel, COUNT(*) AS n, AVG(gross_drug_cost) AS mean,
       QUANTILE_CONT(gross_drug_cost, 0.25) AS q1, QUANTILE_CONT(gross_drug_cost, 0.5) AS median,
       QUANTILE_CONT(gross_drug_cost, 0.75) AS q3, MAX(gross_drug_cost) AS max
FROM c GROUP BY 1
