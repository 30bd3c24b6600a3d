WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1)
SELECT 'ORPHAN_REVERSAL' AS pattern, claim_id, original_claim_id,
       CASE WHEN original_claim_id IS NULL THEN 'NULL_ORIGINAL' ELSE 'UNKNOWN_ORIGINAL' END AS reason, ndc11,
       UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter
FROM c
WHERE claim_status = 'reversed'
  AND (original_claim_id IS NULL OR original_claim_id NOT IN (SELECT claim_id FROM rx_claims WHERE claim_id IS NOT NULL))
