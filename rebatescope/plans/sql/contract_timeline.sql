-- Day by day: the last day stands for all days after the last date in the table.
WITH k AS (
  SELECT LOWER(TRIM(brand_family)) AS brand_family, client_id, contract_id, contract_seq, rebate_basis, rebate_rate,
         effective_date_start AS s, effective_date_end AS e
  FROM rebate_contracts WHERE effective_date_start IS NOT NULL AND (effective_date_end IS NULL OR effective_date_end >= effective_date_start)
), horizon AS (
  SELECT CAST(MAX(GREATEST(s, COALESCE(e, s))) + INTERVAL 1 DAY AS DATE) AS last_day FROM k
), days AS (
  SELECT k.*, CAST(UNNEST(GENERATE_SERIES(CAST(s AS TIMESTAMP), CAST(COALESCE(e, last_day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM k, horizon
), won AS (
  SELECT brand_family, client_id, day, COUNT(*) > 1 AS shared, ARG_MIN(contract_id, (contract_seq, contract_id)) AS contract_id
  FROM days GROUP BY ALL
), runs AS (
  SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY brand_family, client_id, contract_id ORDER BY day) AS INTEGER) AS run FROM won
), stretches AS (
  SELECT brand_family, client_id, contract_id, MIN(day) AS valid_from, MAX(day) AS valid_to, BOOL_OR(shared) AS overlapped
  FROM runs GROUP BY brand_family, client_id, contract_id, run
), named AS (
  SELECT s.*, k.rebate_basis, k.rebate_rate, LAG(s.valid_to) OVER w AS before_to, LAG(k.rebate_basis) OVER w AS before_basis,
         LAG(k.rebate_rate) OVER w AS before_rate
  FROM stretches s JOIN rebate_contracts k USING (contract_id) WINDOW w AS (PARTITION BY s.brand_family, s.client_id ORDER BY s.valid_from)
)
SELECT n.brand_family, n.client_id, valid_from, CASE WHEN valid_to < last_day THEN valid_to END AS valid_to, contract_id, rebate_basis, rebate_rate, overlapped,
       CAST(valid_from - before_to - 1 AS INTEGER) AS gap_days,
       CASE WHEN before_basis = rebate_basis AND before_rate <> 0 THEN rebate_rate / before_rate - 1 END AS rate_change
FROM named n, horizon
