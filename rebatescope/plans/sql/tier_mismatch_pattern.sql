WITH vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(days_supply / 30.0) AS scripts_30, SUM(quantity) AS claimed_quantity
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), dl AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT i.*, LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS d, dl.brand_family FROM rebate_invoices i LEFT JOIN dl ON dl.ndc11 = i.ndc11
  WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), kc AS (
  SELECT l.invoice_id, x.* FROM l JOIN rebate_contracts x
    ON LOWER(TRIM(x.brand_family)) = LOWER(TRIM(l.brand_family)) AND (x.client_id = l.client_id OR x.client_id = '')
   AND x.effective_date_start <= l.d AND (x.effective_date_end IS NULL OR l.d <= x.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.invoice_id ORDER BY CASE WHEN x.client_id = '' THEN 1 ELSE 0 END,
                             x.contract_seq, x.contract_id) = 1
), fm AS (
  SELECT l.invoice_id, f.preferred_flag FROM l JOIN formulary f
    ON f.client_id = l.client_id AND f.ndc11 = l.ndc11 AND f.effective_date_start <= l.d
   AND (f.effective_date_end IS NULL OR l.d <= f.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.invoice_id ORDER BY f.effective_date_start DESC, f.tier) = 1
), j AS (
  SELECT l.invoice_id, l.expected_rebate, kc.rebate_rate AS rate, kc.nonpreferred_rate AS np,
         COALESCE(fm.preferred_flag, FALSE) AS pref,
         CASE kc.rebate_basis WHEN 'PER_30_DAY_SCRIPT' THEN v.scripts_30 WHEN 'PERCENT_GROSS_COST' THEN l.gross_cost
              WHEN 'PER_UNIT' THEN l.invoiced_utilization END AS vol
  FROM l JOIN kc ON kc.invoice_id = l.invoice_id
  LEFT JOIN fm ON fm.invoice_id = l.invoice_id
  LEFT JOIN vol v ON v.ndc11 = l.ndc11 AND v.client_id = l.client_id AND v.quarter = l.invoice_quarter
  WHERE COALESCE(kc.requires_preferred, FALSE) AND kc.nonpreferred_rate IS NOT NULL AND kc.rebate_basis <> 'PMPM_GUARANTEE'
), m AS (
  SELECT *, CASE WHEN vol > 0 THEN expected_rebate / vol END AS implied FROM j
), r AS (
  SELECT *, CASE WHEN pref AND ABS(implied - np) < ABS(implied - rate) THEN 'PREFERRED_AT_NONPREFERRED'
                 WHEN NOT pref AND ABS(implied - rate) < ABS(implied - np) THEN 'NONPREFERRED_AT_PREFERRED' END AS mismatch
  FROM m
)
SELECT invoice_id, 'TIER_MISMATCH' AS pattern, mismatch, implied AS implied_rate,
       CASE WHEN mismatch = 'PREFERRED_AT_NONPREFERRED' THEN GREATEST(0, (rate - implied) * vol) ELSE 0.0 END AS estimated_gap
FROM r WHERE mismatch IS NOT NULL
