WITH rs AS (
  SELECT ndc11, client_id, invoice_quarter AS quarter, SUM(expected_rebate) AS expected,
         SUM(COALESCE(actual_rebate, 0)) AS actual,
         SUM(COALESCE(actual_rebate, 0)) / NULLIF(SUM(expected_rebate), 0) AS value,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
  GROUP BY 1, 2, 3
), rd AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), rp AS (
  SELECT s.*, d.brand_family FROM rs s JOIN rd d ON d.ndc11 = s.ndc11 WHERE s.value IS NOT NULL
), rmed AS (
  SELECT brand_family, quarter, QUANTILE_CONT(value, 0.5) AS median FROM rp GROUP BY 1, 2
), rmad AS (
  SELECT p.brand_family, p.quarter, QUANTILE_CONT(ABS(p.value - m.median), 0.5) AS mad
  FROM rp p JOIN rmed m ON m.brand_family IS NOT DISTINCT FROM p.brand_family AND m.quarter = p.quarter GROUP BY 1, 2
), rz AS (
  SELECT p.*, m.median, a.mad, CASE WHEN a.mad <> 0 THEN 0.6745 * (p.value - m.median) / a.mad END AS z
  FROM rp p JOIN rmed m ON m.brand_family IS NOT DISTINCT FROM p.brand_family AND m.quarter = p.quarter
  JOIN rmad a ON a.brand_family IS NOT DISTINCT FROM p.brand_family AND a.quarter = p.quarter
), vol AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter,
         SUM(days_supply / 30.0) AS scripts_30, SUM(quantity) AS claimed
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1) GROUP BY 1, 2, 3
), l AS (
  SELECT i.*, i.invoice_quarter AS quarter, COALESCE(i.actual_rebate, 0) AS a, CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx, LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS qend,
         v.scripts_30, v.claimed
  FROM rebate_invoices i LEFT JOIN vol v ON v.ndc11 = i.ndc11 AND v.client_id = i.client_id AND v.quarter = i.invoice_quarter
  WHERE REGEXP_FULL_MATCH(i.invoice_quarter, '[0-9]{4}-Q[1-4]')
), kq AS (
  SELECT ndc11, client_id, qidx, SUM(a) / NULLIF(FIRST(scripts_30), 0) AS kaps FROM l GROUP BY 1, 2, 3
), fl AS (SELECT ndc11, MIN(launch_date) AS fl FROM drugs GROUP BY 1),
j AS (
  SELECT l.*, pk.kaps AS prev_aps, z.z, fl.fl,
         l.a / NULLIF(l.expected_rebate, 0) AS real, nk.kaps AS aps,
         l.invoiced_utilization / NULLIF(l.claimed, 0) AS ru
  FROM l LEFT JOIN kq pk ON pk.ndc11 = l.ndc11 AND pk.client_id = l.client_id AND pk.qidx = l.qidx - 1
  LEFT JOIN kq nk ON nk.ndc11 = l.ndc11 AND nk.client_id = l.client_id AND nk.qidx = l.qidx
  LEFT JOIN rz z ON z.ndc11 = l.ndc11 AND z.client_id = l.client_id AND z.quarter = l.quarter
  LEFT JOIN fl ON fl.ndc11 = l.ndc11
), c AS (
  SELECT invoice_id, LIST_FILTER([
    CASE WHEN COALESCE(expected_rebate > 1000 AND a = 0, FALSE) THEN 'MISSING' END,
    CASE WHEN COALESCE(real < 0.75, FALSE) THEN 'LOW_REALIZATION' END,
    CASE WHEN COALESCE(aps < 0.5 * prev_aps, FALSE) THEN 'YIELD_DROP' END,
    CASE WHEN COALESCE(z < -3, FALSE) THEN 'PEER_OUTLIER' END,
    CASE WHEN COALESCE(a = 0 AND fl > CAST(qend - INTERVAL 12 MONTH AS DATE) AND fl <= qend, FALSE) THEN 'NEW_NDC_UNPAID' END,
    CASE WHEN COALESCE(disputed_rebate / NULLIF(expected_rebate, 0) > 0.05, FALSE) THEN 'DISPUTE' END,
    CASE WHEN COALESCE(ABS(real - 0.1) <= 0.005 OR ABS(real - 10) <= 0.5 OR ABS(real - 100) <= 5
                       OR ABS(ru - 0.1) <= 0.005 OR ABS(ru - 10) <= 0.5 OR ABS(ru - 100) <= 5, FALSE) THEN 'UNIT_RATIO' END
  ], lambda x: x IS NOT NULL) AS codes
  FROM j
)
SELECT invoice_id, codes FROM c WHERE LEN(codes) > 0
