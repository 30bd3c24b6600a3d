WITH c AS (
  SELECT *, UPPER(TRIM(group_id)) AS client FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), s AS (
  SELECT c.claim_id, e.client_id, e.line_of_business AS lob, e.client_id = c.client AS same_client, COALESCE(e.line_of_business = c.line_of_business, FALSE) AS same_lob,
         BOOL_OR(e.client_id = c.client) OVER w AS any_client, BOOL_OR(e.client_id = c.client AND e.line_of_business = c.line_of_business) OVER w AS any_lob, e.start_date
  FROM c JOIN enrollment e ON e.member_id = c.member_id AND e.start_date <= c.fill_date AND (e.end_date IS NULL OR c.fill_date <= e.end_date)
  WINDOW w AS (PARTITION BY c.claim_id)
), b AS (
  SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY same_client DESC, same_lob DESC, start_date DESC, client_id, lob) = 1
), d AS (
  SELECT c.claim_id, d.brand_family FROM c JOIN drugs d ON d.ndc11 = c.ndc11 AND d.effective_date_start <= c.fill_date
    AND (d.effective_date_end IS NULL OR c.fill_date <= d.effective_date_end) WHERE c.claim_status = 'paid'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.claim_id ORDER BY d.effective_date_start DESC) = 1
), k AS (
  SELECT c.claim_id, k.rebate_basis, k.rebate_rate FROM c JOIN d USING (claim_id)
  JOIN rebate_contracts k ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(d.brand_family)) AND k.client_id = c.client
    AND k.effective_date_start <= c.fill_date AND (k.effective_date_end IS NULL OR c.fill_date <= k.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.claim_id ORDER BY k.contract_seq, k.contract_id) = 1
)
SELECT c.claim_id, c.client AS client_id,
       CASE WHEN c.member_id IS NULL THEN 'NO_MEMBER' WHEN c.member_id NOT IN (SELECT member_id FROM enrollment) THEN 'UNKNOWN_MEMBER'
            WHEN b.claim_id IS NULL THEN 'NOT_COVERED' WHEN NOT b.any_client THEN 'WRONG_CLIENT'
            WHEN c.line_of_business IS NOT NULL AND NOT COALESCE(b.any_lob, FALSE) THEN 'WRONG_LOB' ELSE 'COVERED' END AS status,
       b.client_id AS enrolled_client_id, b.lob AS enrolled_lob,
       CAST(ROUND(CASE k.rebate_basis WHEN 'PER_30_DAY_SCRIPT' THEN k.rebate_rate * c.days_supply / 30.0
         WHEN 'PERCENT_GROSS_COST' THEN k.rebate_rate * c.gross_drug_cost WHEN 'PER_UNIT' THEN k.rebate_rate * c.quantity END, 2) AS DECIMAL(18,2)) AS expected_rebate
FROM c LEFT JOIN b USING (claim_id) LEFT JOIN k USING (claim_id)
