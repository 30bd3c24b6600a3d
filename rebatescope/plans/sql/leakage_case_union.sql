SELECT pattern, CONCAT_WS('|', ndc11, client_id, quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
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
), keys AS (
  SELECT ndc11, client_id, quarter, SUM(COALESCE(expected_rebate, 0)) AS gap, FIRST(brand_family) AS brand
  FROM pp GROUP BY 1, 2, 3
), lau AS (SELECT ndc11, MIN(launch_date) AS fl FROM drugs GROUP BY 1)
SELECT 'UNMAPPED_LAUNCH' AS pattern, k.ndc11, k.client_id, k.quarter, CAST(ROUND(k.gap, 2) AS DECIMAL(18,2)) AS estimated_gap
FROM keys k JOIN lau ON lau.ndc11 = k.ndc11
WHERE lau.fl > CAST(LAST_DAY(MAKE_DATE(CAST(SUBSTR(k.quarter, 1, 4) AS INTEGER), CAST(SUBSTR(k.quarter, 7, 1) AS INTEGER) * 3, 1)) - INTERVAL 12 MONTH AS DATE)
  AND EXISTS (SELECT 1 FROM rebate_contracts c WHERE LOWER(TRIM(c.brand_family)) = LOWER(TRIM(k.brand))
              AND (c.client_id = k.client_id OR c.client_id = ''))
  AND NOT EXISTS (SELECT 1 FROM rebate_invoices i WHERE i.ndc11 = k.ndc11 AND i.client_id = k.client_id
                  AND i.invoice_quarter = k.quarter AND i.actual_rebate > 0)
)
UNION ALL
SELECT pattern, CONCAT_WS('|', ndc11, client_id, quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
WITH vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(days_supply / 30.0) AS scripts_30, SUM(quantity) AS claimed_quantity
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), dl AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), k AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx, LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS qend,
         SUM(COALESCE(actual_rebate, 0)) AS actual, SUM(gross_cost) AS gross
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]') GROUP BY 1, 2, 3, 4, 5
), kv AS (
  SELECT k.*, v.scripts_30 AS s, k.actual / NULLIF(v.scripts_30, 0) AS aps, k.gross / NULLIF(v.scripts_30, 0) AS gps
  FROM k LEFT JOIN vol v USING (ndc11, client_id, quarter)
), j AS (
  SELECT c.*, p.aps AS paps, p.qend AS pend FROM kv c JOIN kv p
    ON p.ndc11 = c.ndc11 AND p.client_id = c.client_id AND p.qidx = c.qidx - 1
  WHERE c.s > 0 AND p.s > 0 AND c.aps <= 0.4 * p.aps AND ABS(c.s - p.s) <= 0.2 * p.s
    AND ABS(c.gps - p.gps) <= 0.2 * ABS(p.gps)
), t AS (
  SELECT j.ndc11, j.client_id, j.quarter,
    (SELECT f.tier FROM formulary f WHERE f.client_id = j.client_id AND f.ndc11 = j.ndc11 AND f.effective_date_start <= j.qend
       AND (f.effective_date_end IS NULL OR j.qend <= f.effective_date_end) ORDER BY f.effective_date_start DESC, f.tier LIMIT 1) AS t1,
    (SELECT f.tier FROM formulary f WHERE f.client_id = j.client_id AND f.ndc11 = j.ndc11 AND f.effective_date_start <= j.pend
       AND (f.effective_date_end IS NULL OR j.pend <= f.effective_date_end) ORDER BY f.effective_date_start DESC, f.tier LIMIT 1) AS t0,
    EXISTS (SELECT 1 FROM rebate_contracts x JOIN dl ON LOWER(TRIM(x.brand_family)) = LOWER(TRIM(dl.brand_family))
            WHERE dl.ndc11 = j.ndc11 AND (x.client_id = j.client_id OR x.client_id = '')
              AND x.effective_date_start <= j.qend AND (x.effective_date_end IS NULL OR j.qend <= x.effective_date_end)) AS kc,
    (j.paps - j.aps) * j.s AS gap
  FROM j
)
SELECT 'YIELD_COLLAPSE' AS pattern, ndc11, client_id, quarter, CAST(ROUND(gap, 2) AS DECIMAL(18,2)) AS estimated_gap
FROM t WHERE t1 IS NOT NULL AND t1 = t0 AND kc
)
UNION ALL
SELECT pattern, CONCAT_WS('|', ndc11, client_id, quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
WITH l AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, LOWER(TRIM(channel)) AS ch,
         COALESCE(expected_rebate, 0) AS e, COALESCE(actual_rebate, 0) AS a
  FROM rebate_invoices WHERE LOWER(TRIM(channel)) IN ('specialty', 'retail')
), g AS (
  SELECT ndc11, client_id, quarter, SUM(e) FILTER (WHERE ch = 'specialty') AS se, SUM(a) FILTER (WHERE ch = 'specialty') AS sa,
         SUM(e) FILTER (WHERE ch = 'retail') AS re, SUM(a) FILTER (WHERE ch = 'retail') AS ra
  FROM l GROUP BY 1, 2, 3
)
SELECT 'CHANNEL_OMISSION' AS pattern, ndc11, client_id, quarter, CAST(ROUND(se - sa, 2) AS DECIMAL(18,2)) AS estimated_gap
FROM g WHERE se > 0 AND re > 0 AND sa / se <= 0.05 AND ra / re >= 0.80
)
UNION ALL
SELECT pattern, CONCAT_WS('|', ndc11, client_id, quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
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
)
UNION ALL
SELECT pattern, CAST(invoice_id AS VARCHAR) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
WITH vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(quantity) AS claimed
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), d AS (
  SELECT ndc11, package_size FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT i.invoice_id, i.ndc11, i.client_id, i.invoice_quarter AS quarter, i.expected_rebate,
         CASE WHEN v.claimed > 0 THEN i.invoiced_utilization / v.claimed END AS ratio, d.package_size AS ps
  FROM rebate_invoices i
  LEFT JOIN vol v ON v.ndc11 = i.ndc11 AND v.client_id = i.client_id AND v.quarter = i.invoice_quarter
  LEFT JOIN d ON d.ndc11 = i.ndc11
  WHERE REGEXP_FULL_MATCH(i.invoice_quarter, '[0-9]{4}-Q[1-4]')
), f AS (
  SELECT l.*, f.factor FROM l, (
    SELECT UNNEST([0.01, 0.1, 10.0, 100.0]) AS factor) f
  UNION ALL
  SELECT l.*, l.ps FROM l WHERE l.ps IS NOT NULL AND l.ps <> 1 AND l.ps <> 0
  UNION ALL
  SELECT l.*, 1.0 / l.ps FROM l WHERE l.ps IS NOT NULL AND l.ps <> 1 AND l.ps <> 0
), b AS (
  SELECT * FROM f WHERE ratio IS NOT NULL AND ABS(ratio - factor) <= 0.05 * factor
  QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY ABS(ratio - factor)) = 1
)
SELECT invoice_id, 'UNIT_ERROR' AS pattern, ndc11, client_id, quarter, ratio, factor,
       CAST(ROUND(GREATEST(0, expected_rebate / ratio - expected_rebate), 2) AS DECIMAL(18,2)) AS estimated_gap
FROM b
)
UNION ALL
SELECT pattern, CONCAT_WS('|', CAST(contract_id AS VARCHAR), quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
WITH y AS (SELECT UNNEST([2023, 2024, 2025]) AS year),
k AS (
  SELECT k.contract_id, k.client_id, y.year, LOWER(TRIM(k.brand_family)) AS bk, k.minimum_guarantee * 12 AS annual_guarantee
  FROM rebate_contracts k, y
  WHERE k.rebate_basis = 'PMPM_GUARANTEE' AND k.minimum_guarantee > 0 AND k.effective_date_start IS NOT NULL
    AND k.effective_date_start <= MAKE_DATE(y.year, 12, 31)
    AND (k.effective_date_end IS NULL OR k.effective_date_end >= MAKE_DATE(y.year, 1, 1))
), d AS (
  SELECT ndc11, LOWER(TRIM(brand_family)) AS bk FROM drugs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT d.bk, i.client_id, CAST(SUBSTR(i.invoice_quarter, 1, 4) AS INTEGER) AS year, COALESCE(i.actual_rebate, 0) AS a
  FROM rebate_invoices i JOIN d ON d.ndc11 = i.ndc11 WHERE REGEXP_FULL_MATCH(i.invoice_quarter, '[0-9]{4}-Q[1-4]')
), r AS (
  SELECT k.contract_id, k.year, COALESCE(SUM(l.a), 0) AS rebates FROM k LEFT JOIN l
    ON l.bk = k.bk AND l.year = k.year AND (k.client_id = '' OR l.client_id = k.client_id)
  GROUP BY 1, 2
), t AS (
  SELECT k.contract_id, k.year, COALESCE(SUM(p.true_up_amount), 0) AS true_ups FROM k LEFT JOIN (SELECT DISTINCT * FROM rebate_payments) p
    ON p.contract_id = k.contract_id AND YEAR(p.payment_date) IN (k.year, k.year + 1)
  GROUP BY 1, 2
)
SELECT 'GUARANTEE_SHORTFALL' AS pattern, k.contract_id, k.client_id, CONCAT(k.year, '-Q4') AS quarter,
       CAST(NULL AS VARCHAR) AS ndc11, k.annual_guarantee, r.rebates, t.true_ups,
       k.annual_guarantee - r.rebates - t.true_ups AS estimated_gap
FROM k JOIN r USING (contract_id, year) JOIN t USING (contract_id, year)
WHERE k.annual_guarantee - r.rebates - t.true_ups > 0.01
)
UNION ALL
SELECT pattern, CONCAT_WS('|', manufacturer, ndc11, quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
WITH s AS (
  SELECT manufacturer, ndc11, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(disputed_rebate) AS disputed, SUM(disputed_rebate) / NULLIF(SUM(expected_rebate), 0) AS rate,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]') GROUP BY 1, 2, 3
), h AS (
  SELECT a.manufacturer, a.ndc11, a.quarter, a.expected, a.disputed, a.rate,
         LIST(b.rate) FILTER (WHERE b.rate IS NOT NULL) AS hist
  FROM s a LEFT JOIN s b ON b.manufacturer = a.manufacturer AND b.ndc11 = a.ndc11 AND b.qidx < a.qidx
  GROUP BY ALL
), m AS (
  SELECT *, LIST_MEDIAN(hist) AS med, LEN(hist) AS c FROM h
), d AS (
  SELECT *, LIST_MEDIAN(LIST_TRANSFORM(hist, lambda x: ABS(x - med))) AS mad FROM m
)
SELECT 'DISPUTE_SPIKE' AS pattern, manufacturer, ndc11, CAST(NULL AS VARCHAR) AS client_id, quarter, rate,
       CAST(ROUND(disputed - med * expected, 2) AS DECIMAL(18,2)) AS estimated_gap
FROM d
WHERE c >= 4 AND rate > 0 AND ((mad > 0 AND (rate - med) / mad > 4) OR (mad = 0 AND rate > med))
)
UNION ALL
SELECT pattern, CONCAT_WS('|', ndc11, client_id, quarter) AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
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
), cut AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, MIN(cutoff_date) AS cut FROM rebate_invoices GROUP BY 1, 2, 3
), late AS (
  SELECT pp.*, c.paid_date FROM pp JOIN c ON c.claim_id = pp.claim_id
  JOIN cut ON cut.ndc11 = pp.ndc11 AND cut.client_id = pp.client_id AND cut.quarter = pp.quarter
  WHERE c.paid_date > cut.cut
)
SELECT 'LATE_CLAIM' AS pattern, ndc11, client_id, quarter, COUNT(*) AS late_claims, SUM(quantity) AS late_quantity,
       CAST(ROUND(SUM(COALESCE(expected_rebate, 0)), 2) AS DECIMAL(18,2)) AS estimated_gap
FROM late GROUP BY ndc11, client_id, quarter
)
UNION ALL
SELECT pattern, CAST(invoice_id AS VARCHAR) AS entity, CAST(NULL AS VARCHAR) AS ndc11, CAST(NULL AS VARCHAR) AS client_id,
       CAST(NULL AS VARCHAR) AS quarter, CAST(CAST(estimated_gap AS DOUBLE) AS DOUBLE) AS estimated_gap
FROM (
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
)
UNION ALL
SELECT pattern, claim_id AS entity, CAST(ndc11 AS VARCHAR) AS ndc11, CAST(client_id AS VARCHAR) AS client_id,
       CAST(quarter AS VARCHAR) AS quarter, CAST(NULL AS DOUBLE) AS estimated_gap
FROM (
WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1)
SELECT 'ORPHAN_REVERSAL' AS pattern, claim_id, original_claim_id,
       CASE WHEN original_claim_id IS NULL THEN 'NULL_ORIGINAL' ELSE 'UNKNOWN_ORIGINAL' END AS reason, ndc11,
       UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter
FROM c
WHERE claim_status = 'reversed'
  AND (original_claim_id IS NULL OR original_claim_id NOT IN (SELECT claim_id FROM rx_claims WHERE claim_id IS NOT NULL))
)
