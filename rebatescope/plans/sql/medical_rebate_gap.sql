WITH m AS (
  SELECT *, UPPER(TRIM(hcpcs)) AS code FROM medical_claims
  QUALIFY ROW_NUMBER() OVER (PARTITION BY med_claim_id ORDER BY service_date, hcpcs) = 1
), x AS (
  SELECT m.med_claim_id, c.ndc11 AS xn, c.ndc_units_per_unit AS xu, c.effective_date_start AS xs FROM m JOIN hcpcs_crosswalk c
    ON UPPER(TRIM(c.hcpcs)) = m.code AND c.effective_date_start <= m.service_date
   AND (c.effective_date_end IS NULL OR m.service_date <= c.effective_date_end)
), a AS (
  SELECT m.med_claim_id, m.hcpcs, m.ndc11, m.units_billed, COUNT(DISTINCT x.xn) AS n,
         ARG_MAX(x.xu, x.xs) FILTER (WHERE x.xn = m.ndc11) AS own_u, COUNT(*) FILTER (WHERE x.xn = m.ndc11) AS own_n,
         ARG_MAX(x.xn, x.xs) AS any_n, ARG_MAX(x.xu, x.xs) AS any_u
  FROM m LEFT JOIN x ON x.med_claim_id = m.med_claim_id GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, CASE WHEN ndc11 IS NOT NULL AND own_n > 0 THEN ndc11 WHEN ndc11 IS NULL AND n = 1 THEN any_n END AS rn,
            CASE WHEN ndc11 IS NOT NULL AND own_n > 0 THEN own_u WHEN ndc11 IS NULL AND n = 1 THEN any_u END AS ru
  FROM a
), g AS (
  SELECT r.med_claim_id, r.rn AS ndc11, m.client_id, m.service_date AS day, m.billed_amount, r.units_billed * r.ru AS units, d.brand_family
  FROM r JOIN m USING (med_claim_id) JOIN drugs d ON d.ndc11 = r.rn AND d.effective_date_start <= m.service_date
    AND (d.effective_date_end IS NULL OR m.service_date <= d.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.med_claim_id ORDER BY d.effective_date_start DESC) = 1
), k AS (
  SELECT g.med_claim_id, k.rebate_basis, k.rebate_rate FROM g JOIN rebate_contracts k ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(g.brand_family))
    AND k.client_id = g.client_id AND k.effective_date_start <= g.day AND (k.effective_date_end IS NULL OR g.day <= k.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY g.med_claim_id ORDER BY k.contract_seq, k.contract_id) = 1
), p AS (
  SELECT g.*, CAST(ROUND(CASE k.rebate_basis WHEN 'PER_UNIT' THEN k.rebate_rate * units WHEN 'PERCENT_GROSS_COST' THEN k.rebate_rate * billed_amount END, 2)
    AS DECIMAL(18,2)) AS rebate FROM g LEFT JOIN k USING (med_claim_id)
), med AS (
  SELECT ndc11, client_id, CONCAT(YEAR(day), '-Q', QUARTER(day)) AS quarter, COUNT(*) AS med_claims, COUNT(rebate) AS priced_claims,
         ROUND(SUM(units), 4) AS medical_units, CAST(COALESCE(SUM(rebate), 0) AS DECIMAL(18,2)) AS medical_rebate FROM p GROUP BY ALL
), rx AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter, ROUND(SUM(quantity), 4) AS pharmacy_units
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) c WHERE claim_status = 'paid'
    AND EXISTS (SELECT 1 FROM drugs d WHERE d.ndc11 = c.ndc11 AND d.effective_date_start <= c.fill_date AND (d.effective_date_end IS NULL OR c.fill_date <= d.effective_date_end))
  GROUP BY ALL
), inv AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, ROUND(SUM(invoiced_utilization), 4) AS invoiced_units FROM rebate_invoices GROUP BY ALL
), j AS (
  SELECT med.* REPLACE (COALESCE(medical_units, 0) AS medical_units), COALESCE(pharmacy_units, 0) AS pharmacy_units, COALESCE(invoiced_units, 0) AS invoiced_units
  FROM med LEFT JOIN rx USING (ndc11, client_id, quarter) LEFT JOIN inv USING (ndc11, client_id, quarter)
), o AS (
  SELECT *, GREATEST(LEAST(pharmacy_units + medical_units - invoiced_units, medical_units), 0) AS unbilled_units FROM j
)
SELECT *, CASE WHEN medical_units = 0 THEN 0 ELSE CAST(medical_rebate AS DOUBLE) * unbilled_units / medical_units END AS unbilled_rebate FROM o
