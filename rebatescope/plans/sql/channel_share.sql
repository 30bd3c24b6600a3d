WITH c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), g AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id,
         CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter, LOWER(TRIM(channel)) AS channel,
         SUM(quantity) AS quantity
  FROM c WHERE ndc11 IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, quantity / NULLIF(SUM(quantity) OVER (PARTITION BY ndc11, client_id, quarter), 0) AS share FROM g
