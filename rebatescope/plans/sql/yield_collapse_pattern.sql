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
