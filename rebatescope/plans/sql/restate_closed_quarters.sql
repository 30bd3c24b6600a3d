WITH RECURSIVE c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), q AS (
  SELECT invoice_quarter AS quarter, MIN(cutoff_date) AS cutoff FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '\d{4}-Q[1-4]') GROUP BY 1
), seen AS (
  SELECT q.quarter AS scope, c.* FROM c JOIN q ON c.paid_date <= q.cutoff UNION ALL SELECT 'now', c.* FROM c
), e AS (
  SELECT s.scope, s.claim_id, s.original_claim_id AS parent FROM seen s JOIN seen o ON o.scope = s.scope AND o.claim_id = s.original_claim_id
  WHERE s.claim_status IN ('reversed', 'adjusted') AND s.claim_id <> s.original_claim_id
), walk(scope, claim_id, node, depth) AS (
  SELECT scope, claim_id, parent, 1 FROM e
  UNION ALL
  SELECT w.scope, w.claim_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.scope = w.scope AND e.claim_id = w.node WHERE w.depth < 64
), roots AS (
  SELECT scope, claim_id, ARG_MAX(node, depth) AS root FROM walk GROUP BY ALL
), v AS (
  SELECT s.*, CONCAT(YEAR(s.fill_date), '-Q', QUARTER(s.fill_date)) AS quarter
  FROM seen s LEFT JOIN roots r ON r.scope = s.scope AND r.claim_id = s.claim_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY s.scope, COALESCE(r.root, s.claim_id) ORDER BY s.paid_date DESC, s.arrival_ts DESC, s.claim_id DESC) = 1
), kept AS (
  SELECT v.*, UPPER(TRIM(group_id)) AS client_id, v.scope = 'now' AS is_now FROM v JOIN q ON q.quarter = v.quarter
  WHERE v.scope IN ('now', v.quarter) AND claim_status IN ('paid', 'adjusted') AND ndc11 IS NOT NULL
), d AS (
  SELECT kept.scope, kept.claim_id, d.brand_family FROM kept JOIN drugs d ON d.ndc11 = kept.ndc11 AND d.effective_date_start <= kept.fill_date
    AND (d.effective_date_end IS NULL OR kept.fill_date <= d.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kept.scope, kept.claim_id ORDER BY d.effective_date_start DESC) = 1
), k AS (
  SELECT kept.scope, kept.claim_id, k.rebate_basis, k.rebate_rate FROM kept JOIN d USING (scope, claim_id)
  JOIN rebate_contracts k ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(d.brand_family)) AND k.client_id = kept.client_id
    AND k.effective_date_start <= kept.fill_date AND (k.effective_date_end IS NULL OR kept.fill_date <= k.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kept.scope, kept.claim_id ORDER BY k.contract_seq, k.contract_id) = 1
), p AS (
  SELECT kept.*, COALESCE(CAST(ROUND(CASE k.rebate_basis WHEN 'PER_30_DAY_SCRIPT' THEN k.rebate_rate * days_supply / 30.0
    WHEN 'PERCENT_GROSS_COST' THEN k.rebate_rate * gross_drug_cost WHEN 'PER_UNIT' THEN k.rebate_rate * quantity END, 2) AS DECIMAL(18,2)), 0) AS rebate
  FROM kept LEFT JOIN k USING (scope, claim_id)
)
SELECT ndc11, client_id, quarter, COUNT(*) FILTER (NOT is_now) AS claims_at_cutoff, COUNT(*) FILTER (is_now) AS claims_now,
       COALESCE(SUM(quantity) FILTER (NOT is_now), 0) AS units_at_cutoff, COALESCE(SUM(quantity) FILTER (is_now), 0) AS units_now,
       CAST(COALESCE(SUM(rebate) FILTER (NOT is_now), 0) AS DECIMAL(18,2)) AS rebate_at_cutoff,
       CAST(COALESCE(SUM(rebate) FILTER (is_now), 0) AS DECIMAL(18,2)) AS rebate_now,
       CAST(COALESCE(SUM(rebate) FILTER (is_now), 0) - COALESCE(SUM(rebate) FILTER (NOT is_now), 0) AS DECIMAL(18,2)) AS adjustment,
       COALESCE(LIST_SORT(LIST(claim_id) FILTER (NOT is_now)), []) <> COALESCE(LIST_SORT(LIST(claim_id) FILTER (is_now)), []) AS restated
FROM p GROUP BY ALL
