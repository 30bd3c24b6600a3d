WITH c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), d AS (
  SELECT ndc11, brand_family, manufacturer FROM drugs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), u AS (
  SELECT CONCAT(YEAR(c.fill_date), '-Q', QUARTER(c.fill_date)) AS invoice_quarter, d.manufacturer, c.ndc11,
         d.brand_family, UPPER(TRIM(c.group_id)) AS client_id, SUM(c.quantity) AS units,
         SUM(c.days_supply)::BIGINT AS total_days_supply, SUM(c.gross_drug_cost) AS gross
  FROM c JOIN d ON d.ndc11 = c.ndc11 GROUP BY 1, 2, 3, 4, 5
), k AS (
  SELECT * FROM rebate_contracts WHERE client_id <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY manufacturer, brand_family, client_id ORDER BY contract_seq, contract_id) = 1
), e AS (
  SELECT u.*, k.rebate_basis,
         GREATEST(0.0, COALESCE(CASE k.rebate_basis
           WHEN 'PER_30_DAY_SCRIPT' THEN k.rebate_rate * u.total_days_supply / 30.0
           WHEN 'PERCENT_GROSS_COST' THEN k.rebate_rate * u.gross
           WHEN 'PER_UNIT' THEN k.rebate_rate * u.units
           WHEN 'PMPM_GUARANTEE' THEN k.minimum_guarantee / 12.0 END, 0.0)) AS expected,
         0.95 + 0.1 * ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'invoice_noise', u.invoice_quarter, u.manufacturer,
                 u.ndc11, u.client_id)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 AS factor
  FROM u LEFT JOIN k ON k.manufacturer = u.manufacturer AND k.brand_family = u.brand_family AND k.client_id = u.client_id
)
SELECT invoice_quarter, manufacturer, ndc11, brand_family, client_id,
       CAST(ROUND(units, 4) AS DECIMAL(18,4)) AS invoiced_utilization, total_days_supply,
       CAST(ROUND(gross, 2) AS DECIMAL(18,2)) AS gross_cost, rebate_basis,
       CAST(ROUND(expected, 2) AS DECIMAL(18,2)) AS expected_rebate,
       CAST(ROUND(GREATEST(0.0, expected * factor), 2) AS DECIMAL(18,2)) AS actual_rebate,
       CAST(0 AS DECIMAL(18,2)) AS disputed_rebate,
       CAST(ROUND(GREATEST(0.0, expected * factor), 2) AS DECIMAL(18,2)) AS paid_rebate
FROM e
