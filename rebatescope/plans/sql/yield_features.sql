WITH vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(days_supply / 30.0) AS scripts_30, SUM(quantity) AS claimed_quantity
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), wi AS (
  SELECT ndc11, price_effective_date AS pf,
         COALESCE(LEAD(price_effective_date) OVER (PARTITION BY ndc11 ORDER BY price_effective_date), DATE '9999-12-31') AS pt,
         wac_unit_price
  FROM (SELECT ndc11, price_effective_date, MIN(wac_unit_price) AS wac_unit_price FROM wac_prices GROUP BY 1, 2)
), l AS (
  SELECT i.*, COALESCE(i.actual_rebate, 0) AS a, LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS qend
  FROM rebate_invoices i WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), j AS (
  SELECT l.*, v.scripts_30, w.wac_unit_price AS wac FROM l
  LEFT JOIN vol v ON v.ndc11 = l.ndc11 AND v.client_id = l.client_id AND v.quarter = l.invoice_quarter
  LEFT JOIN wi w ON w.ndc11 = l.ndc11 AND w.pf <= l.qend AND l.qend < w.pt
)
SELECT invoice_id, expected_rebate - a AS gap, a / NULLIF(expected_rebate, 0) AS realization,
       a / NULLIF(scripts_30, 0) AS actual_per_script, expected_rebate / NULLIF(scripts_30, 0) AS expected_per_script,
       gross_cost / NULLIF(scripts_30, 0) AS gross_per_script, a / NULLIF(utilization_count, 0) AS rebate_per_claim,
       a / NULLIF(gross_cost, 0) AS share_of_gross, a / NULLIF(invoiced_utilization * wac, 0) AS share_of_wac,
       gross_cost - a AS net_cost
FROM j
