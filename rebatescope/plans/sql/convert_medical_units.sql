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
)
SELECT med_claim_id, hcpcs, rn AS ndc11_resolved, ru AS units_per_unit, units_billed * ru AS ndc_units,
       CASE WHEN n = 0 THEN 'NO_CROSSWALK' WHEN ndc11 IS NOT NULL AND own_n = 0 THEN 'NDC_MISMATCH'
            WHEN ndc11 IS NULL AND n > 1 THEN 'AMBIGUOUS' WHEN ndc11 IS NULL THEN 'MISSING_NDC' ELSE 'OK' END AS status
FROM r
