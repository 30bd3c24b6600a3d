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
), ec AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), edi AS (
  SELECT ndc11, brand_family, effective_date_start AS ds,
         CASE WHEN LEAD(effective_date_start) OVER w IS NOT NULL
                   AND (effective_date_end IS NULL OR effective_date_end >= LEAD(effective_date_start) OVER w)
              THEN CAST(LEAD(effective_date_start) OVER w - INTERVAL 1 DAY AS DATE) ELSE effective_date_end END AS de
  FROM (SELECT * FROM drugs WHERE effective_date_start IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, effective_date_start ORDER BY brand_family) = 1)
  WINDOW w AS (PARTITION BY ndc11 ORDER BY effective_date_start)
), ep AS (
  SELECT c.claim_id, UPPER(TRIM(c.group_id)) AS client_id, c.ndc11, c.fill_date, d.brand_family,
         LOWER(TRIM(c.channel)) AS channel, c.line_of_business
  FROM ec c LEFT JOIN edi d ON d.ndc11 = c.ndc11 AND d.ds <= c.fill_date AND (d.de IS NULL OR c.fill_date <= d.de)
  WHERE c.claim_status = 'paid'
), ef AS (
  SELECT p.claim_id, f.preferred_flag FROM ep p JOIN formulary f
    ON f.client_id = p.client_id AND f.ndc11 = p.ndc11 AND f.effective_date_start <= p.fill_date
   AND (f.effective_date_end IS NULL OR p.fill_date <= f.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.claim_id ORDER BY f.effective_date_start DESC, f.tier) = 1
), ecand AS (
  SELECT p.claim_id, k.*, (k.client_id <> '') AS own FROM ep p JOIN rebate_contracts k
    ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(p.brand_family)) AND (k.client_id = p.client_id OR k.client_id = '')
   AND k.effective_date_start <= p.fill_date AND (k.effective_date_end IS NULL OR p.fill_date <= k.effective_date_end)
), ebest AS (
  SELECT claim_id, MAX(own::INTEGER) AS has_own FROM ecand GROUP BY 1
), ekept AS (
  SELECT ecand.* FROM ecand JOIN ebest USING (claim_id) WHERE ecand.own::INTEGER = ebest.has_own
), en AS (SELECT claim_id, COUNT(DISTINCT contract_id) AS n FROM ekept GROUP BY 1),
ew AS (SELECT * FROM ekept QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY contract_seq, contract_id) = 1),
ej AS (
  SELECT ep.*, COALESCE(ef.preferred_flag, FALSE) AS pref, ew.contract_id, COALESCE(en.n, 0) AS n, ew.channel_exclusions,
         ew.lob_exclusions, COALESCE(ew.requires_preferred, FALSE) AS req, ew.nonpreferred_rate, ew.rebate_rate,
         ew.contract_id IS NOT NULL AS has_k
  FROM ep LEFT JOIN ef USING (claim_id) LEFT JOIN ew USING (claim_id) LEFT JOIN en USING (claim_id)
), er AS (
  SELECT *, CASE WHEN NOT has_k OR brand_family IS NULL THEN 'NO_CONTRACT'
                 WHEN channel IS NOT NULL AND COALESCE(LIST_CONTAINS(LIST_TRANSFORM(channel_exclusions, lambda x: LOWER(TRIM(x))), channel), FALSE) THEN 'CHANNEL_EXCLUDED'
                 WHEN line_of_business IS NOT NULL AND COALESCE(LIST_CONTAINS(lob_exclusions, line_of_business), FALSE) THEN 'LOB_EXCLUDED'
                 WHEN req AND NOT pref AND nonpreferred_rate IS NULL THEN 'NOT_PREFERRED' END AS reason
  FROM ej
), hit AS (
  SELECT pp.* FROM pp JOIN c ON c.claim_id = pp.claim_id JOIN er ON er.claim_id = pp.claim_id
  WHERE c.exclusion_reason IS NOT NULL AND TRIM(c.exclusion_reason) <> '' AND c.line_of_business = 'Commercial'
    AND c.plan_paid > 0 AND c.secondary_payer IS NULL AND er.reason IS NULL
)
SELECT 'WRONG_EXCLUSION' AS pattern, ndc11, client_id, quarter, COUNT(*) AS claims,
       CAST(ROUND(SUM(COALESCE(expected_rebate, 0)), 2) AS DECIMAL(18,2)) AS estimated_gap
FROM hit GROUP BY ndc11, client_id, quarter
