WITH vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter, SUM(days_supply / 30.0) AS scripts_30
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), dl AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT i.*, dl.brand_family, CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) AS n,
         LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS d
  FROM rebate_invoices i LEFT JOIN dl ON dl.ndc11 = i.ndc11
  WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]') AND actual_rebate IS NOT NULL
), k AS (
  SELECT l.*, x.contract_id, x.rebate_basis, x.rebate_rate FROM l JOIN rebate_contracts x
    ON LOWER(TRIM(x.brand_family)) = LOWER(TRIM(l.brand_family)) AND (x.client_id = l.client_id OR x.client_id = '')
   AND x.effective_date_start <= l.d AND (x.effective_date_end IS NULL OR l.d <= x.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.invoice_id ORDER BY CASE WHEN x.client_id = '' THEN 1 ELSE 0 END, x.contract_seq, x.contract_id) = 1
), v AS (
  SELECT k.*, CASE rebate_basis WHEN 'PERCENT_GROSS_COST' THEN gross_cost WHEN 'PER_UNIT' THEN invoiced_utilization
                                WHEN 'PER_30_DAY_SCRIPT' THEN scripts_30 END AS volume,
         ROW_NUMBER() OVER (PARTITION BY k.ndc11, k.client_id, invoice_quarter ORDER BY invoice_id) AS nth
  FROM k LEFT JOIN vol ON vol.ndc11 = k.ndc11 AND vol.client_id = k.client_id AND vol.quarter = k.invoice_quarter
  WHERE rebate_basis <> 'PMPM_GUARANTEE' AND rebate_rate <> 0
), s AS (
  SELECT contract_id, invoice_quarter AS q, n, rebate_rate AS rate, SUM(actual_rebate) AS actual,
         SUM(CASE WHEN rebate_basis = 'PER_30_DAY_SCRIPT' AND nth > 1 THEN 0 ELSE volume END) AS volume
  FROM v WHERE volume > 0 GROUP BY ALL
), o AS (
  SELECT *, actual / volume AS implied,
         CASE WHEN actual / volume / rate - 1 > 0.05 THEN 'OVER' WHEN actual / volume / rate - 1 < -0.05 THEN 'UNDER' END AS direction FROM s
), g AS (
  SELECT *, n - ROW_NUMBER() OVER (PARTITION BY contract_id, direction ORDER BY n) AS run FROM o WHERE direction IS NOT NULL
)
SELECT contract_id, MIN(q) AS first_quarter, MAX(q) AS last_quarter, COUNT(*)::INTEGER AS quarters, direction, ANY_VALUE(rate) AS contracted_rate,
       AVG(implied) AS mean_implied_rate, SUM(actual - rate * volume) AS dollars
FROM g GROUP BY contract_id, direction, run HAVING COUNT(*) >= 2
