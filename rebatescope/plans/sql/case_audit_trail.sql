WITH l AS (
  SELECT ndc11, client_id, invoice_quarter, invoice_id FROM rebate_invoices i
  WHERE EXISTS (SELECT 1 FROM case_outcomes c WHERE (c.ndc11, c.client_id, c.invoice_quarter) = (i.ndc11, i.client_id, i.invoice_quarter))
), q AS (
  SELECT DISTINCT team_id, run_id, invoice_id FROM published_queues
), r AS (
  SELECT team_id, run_id, MIN(published_ts) AS ts,
         LAG(run_id) OVER (PARTITION BY team_id ORDER BY MIN(published_ts), run_id) AS previous FROM published_queues GROUP BY 1, 2
), e AS (
  SELECT r.ts, 'QUEUED' AS event, q.invoice_id, r.run_id FROM r JOIN q USING (team_id, run_id)
  WHERE NOT EXISTS (SELECT 1 FROM q p WHERE p.team_id = r.team_id AND p.run_id = r.previous AND p.invoice_id = q.invoice_id)
  UNION ALL
  SELECT r.ts, 'DROPPED', p.invoice_id, r.run_id FROM r JOIN q p ON p.team_id = r.team_id AND p.run_id = r.previous
  WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.team_id = r.team_id AND q.run_id = r.run_id AND q.invoice_id = p.invoice_id)
), a AS (
  SELECT l.ndc11, l.client_id, l.invoice_quarter, e.ts AS event_ts, event, invoice_id, run_id AS ref_id, NULL AS decision, NULL::DOUBLE AS amount
  FROM e JOIN l USING (invoice_id)
  UNION ALL
  SELECT ndc11, client_id, invoice_quarter, ts, 'REVIEWED', NULL, outcome_id, decision, recovered_amount FROM case_outcomes
  UNION ALL
  SELECT l.ndc11, l.client_id, l.invoice_quarter, p.payment_date::TIMESTAMP, 'PAID', invoice_id, payment_id, NULL, paid_amount
  FROM (SELECT DISTINCT payment_id, invoice_id, payment_date, paid_amount FROM rebate_payments) p JOIN l USING (invoice_id)
)
SELECT ndc11, client_id, invoice_quarter,
       ROW_NUMBER() OVER (PARTITION BY ndc11, client_id, invoice_quarter ORDER BY event_ts, event, ref_id, invoice_id)::INTEGER AS seq,
       event_ts, event, invoice_id, ref_id, decision, amount
FROM a
