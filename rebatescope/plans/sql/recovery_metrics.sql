WITH cur AS (
  SELECT *, MIN(ts) OVER (PARTITION BY ndc11, client_id, invoice_quarter) AS first_ts FROM case_outcomes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, client_id, invoice_quarter ORDER BY ts DESC, outcome_id DESC) = 1
), g AS (
  SELECT ndc11, client_id, invoice_quarter, SUM(expected_rebate - COALESCE(actual_rebate, 0)) AS gap
  FROM rebate_invoices GROUP BY 1, 2, 3
), j AS (SELECT c.*, COALESCE(g.gap, 0) AS gap FROM cur c LEFT JOIN g USING (ndc11, client_id, invoice_quarter))
SELECT COUNT(*)::BIGINT AS cases, COUNT(*) FILTER (WHERE decision = 'VALID')::BIGINT AS valid_cases,
       COALESCE(SUM(gap), 0) AS identified,
       COALESCE(SUM(disputed_amount) FILTER (WHERE decision = 'VALID'), 0) AS validated,
       COALESCE(SUM(recovered_amount), 0) AS recovered,
       COALESCE(SUM(recovered_amount), 0) / NULLIF(COALESCE(SUM(disputed_amount) FILTER (WHERE decision = 'VALID'), 0), 0) AS recovery_rate,
       COUNT(*) FILTER (WHERE dispute_status = 'WON') / NULLIF(COUNT(*) FILTER (WHERE dispute_status IN ('WON', 'LOST')), 0)::DOUBLE AS win_rate,
       AVG(EPOCH(ts - first_ts) / 86400.0) FILTER (WHERE dispute_status = 'WON') AS mean_days_to_recovery
FROM j
