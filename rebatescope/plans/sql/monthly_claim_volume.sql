WITH c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
)
SELECT STRFTIME(fill_date, '%Y-%m') AS month, COUNT(*) AS claims FROM c GROUP BY 1
