WITH s AS (
  SELECT member_id, client_id, GREATEST(DATE_TRUNC('month', start_date), DATE '2023-01-01') AS ms,
         LEAST(DATE_TRUNC('month', COALESCE(end_date, DATE '2025-12-01')), DATE '2025-12-01') AS me
  FROM enrollment WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), mm AS (
  SELECT DISTINCT member_id, client_id, CAST(UNNEST(GENERATE_SERIES(ms, me, INTERVAL 1 MONTH)) AS DATE) AS month FROM s WHERE ms <= me
), q AS (
  SELECT client_id, CONCAT(YEAR(month), '-Q', QUARTER(month)) AS quarter, COUNT(*) AS member_months FROM mm GROUP BY 1, 2
), r AS (
  SELECT client_id, invoice_quarter AS quarter, SUM(COALESCE(actual_rebate, 0)) AS rebate FROM rebate_invoices GROUP BY 1, 2
), p AS (
  SELECT UPPER(TRIM(group_id)) AS client_id, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter, SUM(plan_paid) AS plan_paid
  FROM (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1)
  WHERE claim_status = 'paid' GROUP BY 1, 2
)
SELECT q.client_id, q.quarter, q.member_months::BIGINT AS member_months, COALESCE(r.rebate, 0) AS rebate,
       COALESCE(p.plan_paid, 0) AS plan_paid, COALESCE(p.plan_paid, 0) - COALESCE(r.rebate, 0) AS net_cost,
       COALESCE(r.rebate, 0) / q.member_months AS rebate_pmpm,
       (COALESCE(p.plan_paid, 0) - COALESCE(r.rebate, 0)) / q.member_months AS net_cost_pmpm
FROM q LEFT JOIN r USING (client_id, quarter) LEFT JOIN p USING (client_id, quarter)
WHERE q.member_months > 0
