WITH mt AS (
WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), p AS (
  SELECT c.claim_id, UPPER(TRIM(c.group_id)) AS client_id, c.ndc11, c.fill_date,
         CONCAT(YEAR(c.fill_date), '-Q', QUARTER(c.fill_date)) AS quarter, d.manufacturer, d.brand_family,
         d.gpi_class, d.specialty_flag, d.package_size, d.launch_date, c.member_id, c.claim_status,
         LOWER(TRIM(c.channel)) AS channel, c.days_supply, c.quantity, c.gross_drug_cost
  FROM c JOIN drugs d ON d.ndc11 = c.ndc11 AND d.effective_date_start <= c.fill_date
       AND (d.effective_date_end IS NULL OR c.fill_date <= d.effective_date_end)
  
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
), ik AS (
  SELECT DISTINCT ndc11, client_id, invoice_quarter AS quarter FROM rebate_invoices
), j AS (
  SELECT pp.*, ik.ndc11 IS NOT NULL AS has_inv FROM pp LEFT JOIN ik USING (ndc11, client_id, quarter)
)
SELECT ndc11, brand_family, manufacturer, client_id, quarter, channel, COUNT(DISTINCT claim_id) AS claims,
       COUNT(DISTINCT member_id) AS members, SUM(days_supply / 30.0) AS scripts_30, SUM(gross_drug_cost) AS gross,
       COALESCE(SUM(expected_rebate)::DOUBLE, 0) AS expected_rebate,
       COUNT(*) FILTER (WHERE claim_status = 'reversed') / COUNT(*)::DOUBLE AS reversal_rate,
       COUNT(*) FILTER (WHERE preferred_flag) / COUNT(*)::DOUBLE AS preferred_rate,
       COUNT(*) FILTER (WHERE specialty_flag) / COUNT(*)::DOUBLE AS specialty_rate,
       COUNT(*) FILTER (WHERE contract_id IS NULL) / COUNT(*)::DOUBLE AS missing_contract_rate,
       COUNT(*) FILTER (WHERE NOT has_inv) / COUNT(*)::DOUBLE AS missing_invoice_rate
FROM j GROUP BY ndc11, brand_family, manufacturer, client_id, quarter, channel
), mode AS (
  SELECT channel AS m FROM mt WHERE channel IS NOT NULL GROUP BY channel ORDER BY COUNT(*) DESC, channel LIMIT 1
), f AS (
  SELECT mt.*, COALESCE(mt.channel, (SELECT m FROM mode)) AS ch FROM mt
), lc AS (SELECT ch, COUNT(*) AS c FROM f GROUP BY ch),
mf AS (SELECT manufacturer, COUNT(*) AS c FROM mt GROUP BY manufacturer),
codes AS (
  SELECT manufacturer, CAST(ROW_NUMBER() OVER (ORDER BY c DESC, manufacturer) - 1 AS INTEGER) AS code
  FROM mf WHERE manufacturer IS NOT NULL
)
SELECT f.ndc11, f.client_id, f.quarter, f.channel, LN(1 + GREATEST(f.gross, 0)) AS log_gross,
       LN(1 + GREATEST(f.expected_rebate, 0)) AS log_expected,
       CASE WHEN lc.c < 20 THEN 'OTHER' ELSE f.ch END AS channel_level,
       COALESCE(codes.code, -1) AS manufacturer_code, mf.c / (SELECT COUNT(*) FROM mt)::DOUBLE AS manufacturer_freq
FROM f LEFT JOIN lc ON lc.ch IS NOT DISTINCT FROM f.ch
LEFT JOIN mf ON mf.manufacturer IS NOT DISTINCT FROM f.manufacturer
LEFT JOIN codes ON codes.manufacturer = f.manufacturer
