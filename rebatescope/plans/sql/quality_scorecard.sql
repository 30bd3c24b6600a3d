WITH flags AS (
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
), fs AS (
  SELECT ndc11, MIN(STRFTIME(fill_date, '%Y-%m')) AS fm FROM flags WHERE unknown_ndc AND ndc11 IS NOT NULL GROUP BY 1
), m AS (
  SELECT STRFTIME(f.fill_date, '%Y-%m') AS period, f.*, fs.fm FROM flags f LEFT JOIN fs ON fs.ndc11 = f.ndc11
), monthly AS (
  SELECT period, AVG(unknown_ndc::INTEGER::DOUBLE) AS missing_ndc_rate,
         AVG(missing_contract::INTEGER::DOUBLE) AS missing_contract_rate,
         AVG(missing_formulary::INTEGER::DOUBLE) AS missing_formulary_rate,
         AVG((orphan_reversal OR reversal_without_original)::INTEGER::DOUBLE) AS reversal_mismatch_rate,
         COUNT(*) FILTER (WHERE quantity_outlier)::DOUBLE AS unit_exceptions,
         COUNT(DISTINCT CASE WHEN fm = period THEN ndc11 END)::DOUBLE AS new_unmapped_ndcs
  FROM m GROUP BY period
), c1 AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), ck AS (
  SELECT DISTINCT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS invoice_quarter FROM c1
), li AS (
  SELECT i.*, EXISTS (SELECT 1 FROM ck WHERE ck.ndc11 = i.ndc11 AND ck.client_id = i.client_id
                      AND ck.invoice_quarter = i.invoice_quarter) AS backed,
         i.invoice_id IN (SELECT invoice_id FROM rebate_payments WHERE invoice_id IS NOT NULL) AS paid
  FROM rebate_invoices i WHERE REGEXP_FULL_MATCH(i.invoice_quarter, '[0-9]{4}-Q[1-4]')
), im AS (
  SELECT SUBSTR(invoice_quarter, 1, 4) || '-' || LPAD(CAST(CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3 AS VARCHAR), 2, '0') AS period,
         AVG(backed::INTEGER::DOUBLE) AS invoice_match_rate, AVG(paid::INTEGER::DOUBLE) AS payment_match_rate
  FROM li GROUP BY 1
), metrics AS (
  SELECT COALESCE(m.period, i.period) AS period, m.missing_ndc_rate, m.missing_contract_rate, m.missing_formulary_rate,
         m.reversal_mismatch_rate, m.unit_exceptions, m.new_unmapped_ndcs, i.invoice_match_rate, i.payment_match_rate
  FROM monthly m FULL OUTER JOIN im i ON i.period = m.period
), long AS (
  SELECT period, 'missing_ndc_rate' AS metric, missing_ndc_rate AS value FROM metrics
  UNION ALL SELECT period, 'missing_contract_rate', missing_contract_rate FROM metrics
  UNION ALL SELECT period, 'missing_formulary_rate', missing_formulary_rate FROM metrics
  UNION ALL SELECT period, 'reversal_mismatch_rate', reversal_mismatch_rate FROM metrics
  UNION ALL SELECT period, 'unit_exceptions', unit_exceptions FROM metrics
  UNION ALL SELECT period, 'new_unmapped_ndcs', new_unmapped_ndcs FROM metrics
  UNION ALL SELECT period, 'invoice_match_rate', invoice_match_rate FROM metrics
  UNION ALL SELECT period, 'payment_match_rate', payment_match_rate FROM metrics
), graded AS (
  SELECT period, metric, value,
    CASE metric
      WHEN 'missing_ndc_rate' THEN CASE WHEN value >= 0.05 THEN 'RED' WHEN value >= 0.03 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'missing_contract_rate' THEN CASE WHEN value >= 0.10 THEN 'RED' WHEN value >= 0.05 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'missing_formulary_rate' THEN CASE WHEN value >= 0.05 THEN 'RED' WHEN value >= 0.02 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'reversal_mismatch_rate' THEN CASE WHEN value >= 0.02 THEN 'RED' WHEN value >= 0.01 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'unit_exceptions' THEN CASE WHEN value >= 50 THEN 'RED' WHEN value >= 20 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'new_unmapped_ndcs' THEN CASE WHEN value >= 100 THEN 'RED' WHEN value >= 50 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'invoice_match_rate' THEN CASE WHEN value < 0.90 THEN 'RED' WHEN value < 0.95 THEN 'YELLOW' ELSE 'GREEN' END
      WHEN 'payment_match_rate' THEN CASE WHEN value < 0.90 THEN 'RED' WHEN value < 0.95 THEN 'YELLOW' ELSE 'GREEN' END
    END AS grade
  FROM long WHERE value IS NOT NULL
), gates AS (
  SELECT 'orphan_ndc_share' AS metric, (SELECT AVG(unknown_ndc::INTEGER::DOUBLE) FROM flags) AS value, 0.05 AS lim
  UNION ALL SELECT 'unbacked_invoice_share', (SELECT 1 - AVG(backed::INTEGER::DOUBLE) FROM li), 0.10
  UNION ALL SELECT 'invalid_ndc_share', (SELECT AVG(invalid_ndc_format::INTEGER::DOUBLE) FROM flags), 0.01
  UNION ALL SELECT 'count_mismatch_share',
    (SELECT ABS((SELECT SUM(utilization_count) FROM rebate_invoices)
                - (COUNT(*) FILTER (WHERE claim_status = 'paid') - COUNT(*) FILTER (WHERE claim_status = 'reversed')))
            / NULLIF((COUNT(*) FILTER (WHERE claim_status = 'paid') - COUNT(*) FILTER (WHERE claim_status = 'reversed')), 0)::DOUBLE
     FROM c1), 0.01
  UNION ALL SELECT 'missing_contract_date_share', (SELECT AVG((effective_date_start IS NULL)::INTEGER::DOUBLE) FROM rebate_contracts), 0.05
  UNION ALL SELECT 'reversal_imbalance_share', (SELECT AVG((orphan_reversal OR reversal_without_original)::INTEGER::DOUBLE) FROM flags), 0.02
), alerts AS (
  SELECT 'missing_ndc_alerts' AS metric, COUNT(*) FILTER (WHERE metric = 'missing_ndc_rate' AND grade = 'RED')::DOUBLE AS value FROM graded
  UNION ALL SELECT 'reconciliation_alerts', COUNT(*) FILTER (WHERE metric = 'invoice_match_rate' AND grade = 'RED')::DOUBLE FROM graded
)
SELECT period, metric, value, grade FROM graded
UNION ALL SELECT 'ALL', metric, value, CASE WHEN value > lim THEN 'STOP' ELSE 'OK' END FROM gates
UNION ALL SELECT 'ALL', metric, value, CASE WHEN value > 0 THEN 'ALERT' ELSE 'OK' END FROM alerts
