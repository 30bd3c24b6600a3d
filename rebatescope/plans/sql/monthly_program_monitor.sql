WITH q AS (
  SELECT team_id, run_id, invoice_id, MIN(rank) AS rank, MAX(rebate_gap) AS gap FROM published_queues GROUP BY ALL
), runs AS (
  SELECT team_id, run_id, MIN(published_ts) AS entry_ts FROM published_queues GROUP BY ALL
), lines AS (
  SELECT DISTINCT invoice_id, ndc11, client_id, invoice_quarter FROM rebate_invoices
), entries AS (
  SELECT ndc11, client_id, invoice_quarter, team_id, run_id, entry_ts, MIN(rank) AS rank, SUM(gap) AS gap
  FROM q JOIN runs USING (team_id, run_id) JOIN lines USING (invoice_id)
  GROUP BY ndc11, client_id, invoice_quarter, team_id, run_id, entry_ts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, client_id, invoice_quarter ORDER BY entry_ts, team_id, run_id) = 1
), results AS (
  SELECT e.*, o.outcome_id, o.decision, o.recovered_amount, o.ts FROM entries e LEFT JOIN case_outcomes o
    ON o.ndc11 = e.ndc11 AND o.client_id = e.client_id AND o.invoice_quarter = e.invoice_quarter AND o.ts >= e.entry_ts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.ndc11, e.client_id, e.invoice_quarter ORDER BY o.ts DESC NULLS LAST, o.outcome_id DESC) = 1
), months AS (
  SELECT DISTINCT DATE_TRUNC('month', entry_ts) AS m FROM runs
), figures AS (
  SELECT m, COUNT(e.entry_ts) AS cases, COUNT(outcome_id) AS reviewed, COALESCE(SUM(gap), 0) AS identified,
         COALESCE(SUM(recovered_amount), 0) AS recovered,
         COUNT(*) FILTER (rank <= 100 AND decision = 'VALID')
           / NULLIF(COUNT(*) FILTER (rank <= 100 AND decision IN ('VALID', 'INVALID')), 0)::DOUBLE AS p,
         MEDIAN(DATE_DIFF('day', entry_ts::DATE, ts::DATE)) FILTER (recovered_amount > 0) AS median_days
  FROM months LEFT JOIN results e ON DATE_TRUNC('month', e.entry_ts) = m GROUP BY m
)
SELECT STRFTIME(f.m, '%Y-%m') AS month, f.cases, f.reviewed, f.identified, f.recovered, f.p AS precision_at_100, f.median_days,
       COALESCE(f.p < 0.5 AND b.p < 0.5, FALSE) AS reassess
FROM figures f LEFT JOIN figures b ON b.m = f.m - INTERVAL 1 MONTH
