WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), p AS (
  SELECT c.claim_id, UPPER(TRIM(c.group_id)) AS client_id, c.ndc11, c.fill_date,
         CONCAT(YEAR(c.fill_date), '-Q', QUARTER(c.fill_date)) AS quarter, d.manufacturer, d.brand_family,
         d.gpi_class, d.specialty_flag, d.package_size, d.launch_date, c.member_id, c.claim_status,
         LOWER(TRIM(c.channel)) AS channel, c.days_supply, c.quantity, c.gross_drug_cost
  FROM c JOIN drugs d ON d.ndc11 = c.ndc11 AND d.effective_date_start <= c.fill_date
       AND (d.effective_date_end IS NULL OR c.fill_date <= d.effective_date_end)
  WHERE c.claim_status = 'paid'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.claim_id ORDER BY d.effective_date_start DESC) = 1
), f AS (
  SELECT p.claim_id, f.tier, f.preferred_flag, f.effective_date_start AS formulary_start FROM p JOIN formulary f
    ON f.client_id = p.client_id AND f.ndc11 = p.ndc11 AND f.effective_date_start <= p.fill_date
   AND (f.effective_date_end IS NULL OR p.fill_date <= f.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.claim_id ORDER BY f.effective_date_start DESC, f.tier) = 1
), k AS (
  SELECT p.claim_id, k.contract_id, k.rebate_basis, k.rebate_rate, k.effective_date_start AS contract_start,
         k.effective_date_end AS contract_end
  FROM p JOIN rebate_contracts k
    ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(p.brand_family)) AND k.client_id = p.client_id
   AND k.effective_date_start <= p.fill_date AND (k.effective_date_end IS NULL OR p.fill_date <= k.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.claim_id ORDER BY k.contract_seq, k.contract_id) = 1
), pp AS (
  SELECT p.*, f.tier, f.preferred_flag, f.formulary_start, k.contract_id, k.contract_start, k.contract_end,
         CAST(ROUND(CASE k.rebate_basis WHEN 'PER_30_DAY_SCRIPT' THEN k.rebate_rate * p.days_supply / 30.0
                  WHEN 'PERCENT_GROSS_COST' THEN k.rebate_rate * p.gross_drug_cost
                  WHEN 'PER_UNIT' THEN k.rebate_rate * p.quantity END, 2) AS DECIMAL(18,2)) AS expected_rebate
  FROM p LEFT JOIN f ON f.claim_id = p.claim_id LEFT JOIN k ON k.claim_id = p.claim_id
)
SELECT claim_id, CAST((YEAR(fill_date) - YEAR(launch_date)) * 12 + MONTH(fill_date) - MONTH(launch_date)
         - CASE WHEN DAY(fill_date) < DAY(launch_date) THEN 1 ELSE 0 END AS INTEGER) AS launch_age_months,
       DATEDIFF('day', contract_start, fill_date)::INTEGER AS days_since_contract_start,
       DATEDIFF('day', fill_date, contract_end)::INTEGER AS days_to_contract_end,
       DATEDIFF('day', formulary_start, fill_date)::INTEGER AS days_since_formulary_start,
       SUBSTR(gpi_class, 1, 2) AS class2, SUBSTR(gpi_class, 1, 4) AS class4,
       CASE WHEN package_size IS NULL THEN NULL WHEN package_size <= 1 THEN 'unit' WHEN package_size <= 30 THEN 'small'
            WHEN package_size <= 90 THEN 'medium' ELSE 'large' END AS package_bucket
FROM pp
