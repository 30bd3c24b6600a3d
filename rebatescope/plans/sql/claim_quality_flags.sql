WITH c AS (
  SELECT *, UPPER(TRIM(group_id)) AS client_id FROM rx_claims
  QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), d AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), pb AS (
  SELECT LOWER(TRIM(brand_family)) AS bk, COUNT(DISTINCT manufacturer) > 1 AS multi FROM drugs GROUP BY 1
), med AS (
  SELECT ndc11, QUANTILE_CONT(quantity, 0.5) AS mq FROM c WHERE quantity > 0 GROUP BY 1
), km AS (
  SELECT c.claim_id, COUNT(DISTINCT k.contract_id) FILTER (WHERE k.client_id <> '') AS own, COUNT(*) AS anyk
  FROM c JOIN d ON d.ndc11 = c.ndc11 JOIN rebate_contracts k
    ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(d.brand_family)) AND (k.client_id = c.client_id OR k.client_id = '')
   AND k.effective_date_start IS NOT NULL AND k.effective_date_start <= c.fill_date
   AND (k.effective_date_end IS NULL OR c.fill_date <= k.effective_date_end)
  GROUP BY 1
), j AS (
  SELECT c.*, d.ndc11 IS NOT NULL AS known, d.brand_family AS brand, pb.multi, med.mq, km.own, km.anyk,
    EXISTS (SELECT 1 FROM drugs x WHERE x.ndc11 = c.ndc11 AND x.effective_date_start IS NOT NULL
            AND x.effective_date_start <= c.fill_date AND (x.effective_date_end IS NULL OR c.fill_date <= x.effective_date_end)) AS active,
    EXISTS (SELECT 1 FROM formulary f WHERE f.client_id = c.client_id AND f.ndc11 = c.ndc11 AND f.effective_date_start IS NOT NULL
            AND f.effective_date_start <= c.fill_date AND (f.effective_date_end IS NULL OR c.fill_date <= f.effective_date_end)) AS onf,
    EXISTS (SELECT 1 FROM enrollment e WHERE e.member_id = c.member_id AND e.client_id = c.client_id AND e.start_date IS NOT NULL
            AND e.start_date <= c.fill_date AND (e.end_date IS NULL OR c.fill_date <= e.end_date)) AS enrolled,
    c.original_claim_id IN (SELECT claim_id FROM rx_claims WHERE claim_id IS NOT NULL) AS orig_found
  FROM c LEFT JOIN d ON d.ndc11 = c.ndc11
  LEFT JOIN pb ON pb.bk = LOWER(TRIM(d.brand_family))
  LEFT JOIN med ON med.ndc11 = c.ndc11
  LEFT JOIN km ON km.claim_id = c.claim_id
), f AS (
  SELECT claim_id, fill_date, ndc11,
    NOT COALESCE(REGEXP_FULL_MATCH(ndc11, '[0-9]{11}'), FALSE) AS invalid_ndc_format,
    NOT known AS unknown_ndc,
    known AND NOT active AS inactive_ndc,
    known AND brand IS NULL AS missing_brand,
    NOT onf AS missing_formulary,
    COALESCE(anyk, 0) = 0 AS missing_contract,
    COALESCE(own, 0) > 1 AS ambiguous_contract,
    COALESCE(multi, FALSE) AS ambiguous_manufacturer,
    COALESCE(quantity <= 0, FALSE) AS quantity_nonpositive,
    COALESCE(quantity > 10 * mq OR (quantity > 0 AND quantity < mq / 10), FALSE) AS quantity_outlier,
    COALESCE(days_supply <= 0 OR days_supply > 365, FALSE) AS days_supply_invalid,
    COALESCE(plan_paid > gross_drug_cost + 0.01, FALSE) AS plan_paid_over_gross,
    claim_status IN ('reversed', 'adjusted') AND original_claim_id IS NULL AS reversal_without_original,
    claim_status IN ('reversed', 'adjusted') AND original_claim_id IS NOT NULL AND NOT COALESCE(orig_found, FALSE) AS orphan_reversal,
    COALESCE(DATEDIFF('day', fill_date, paid_date) > 90, FALSE) AS late_payment,
    COALESCE(fill_date > DATE '2025-12-31' OR fill_date > paid_date, FALSE) AS future_fill,
    NOT enrolled AS member_not_enrolled
  FROM j
)
SELECT *, (invalid_ndc_format::INTEGER + unknown_ndc::INTEGER + inactive_ndc::INTEGER + missing_brand::INTEGER
           + missing_formulary::INTEGER + missing_contract::INTEGER + ambiguous_contract::INTEGER
           + ambiguous_manufacturer::INTEGER + quantity_nonpositive::INTEGER + quantity_outlier::INTEGER
           + days_supply_invalid::INTEGER + plan_paid_over_gross::INTEGER + reversal_without_original::INTEGER
           + orphan_reversal::INTEGER + late_payment::INTEGER + future_fill::INTEGER + member_not_enrolled::INTEGER)::INTEGER AS flag_count
FROM f
