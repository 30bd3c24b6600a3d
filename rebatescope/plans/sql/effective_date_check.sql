WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), d AS (
  SELECT ndc11, MIN(launch_date) AS first_launch,
         CASE WHEN COUNT(effective_date_end) = COUNT(*) THEN MAX(effective_date_end) END AS last_end,
         ARG_MAX(brand_family, effective_date_start) AS brand
  FROM drugs GROUP BY ndc11
), p AS (
  SELECT c.claim_id, c.ndc11, c.fill_date, UPPER(TRIM(c.group_id)) AS client_id, LOWER(TRIM(d.brand)) AS bk,
         d.first_launch, d.last_end
  FROM c JOIN d ON d.ndc11 = c.ndc11 WHERE c.claim_status = 'paid'
)
SELECT claim_id, 'BEFORE_LAUNCH' AS issue, ndc11, fill_date FROM p WHERE fill_date < first_launch
UNION ALL
SELECT claim_id, 'AFTER_END', ndc11, fill_date FROM p WHERE fill_date > last_end
UNION ALL
SELECT claim_id, 'NO_CONTRACT', ndc11, fill_date FROM p
WHERE NOT EXISTS (
  SELECT 1 FROM rebate_contracts k WHERE LOWER(TRIM(k.brand_family)) = p.bk AND (k.client_id = p.client_id OR k.client_id = '')
    AND k.effective_date_start IS NOT NULL AND k.effective_date_start <= p.fill_date
    AND (k.effective_date_end IS NULL OR p.fill_date <= k.effective_date_end))
