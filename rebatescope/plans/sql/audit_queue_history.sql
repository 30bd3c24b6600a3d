WITH q AS (
  SELECT team_id, run_id, invoice_id, MIN(rank) AS rank FROM published_queues GROUP BY ALL
), runs AS (
  SELECT team_id, run_id, MIN(published_ts) AS published_ts FROM published_queues GROUP BY ALL
), r AS (
  SELECT *, LAG(run_id) OVER (PARTITION BY team_id ORDER BY published_ts, run_id) AS previous_run_id FROM runs
), now AS (
  SELECT r.*, q.invoice_id, q.rank FROM r JOIN q USING (team_id, run_id)
), before AS (
  SELECT r.*, q.invoice_id, q.rank FROM r JOIN q ON q.team_id = r.team_id AND q.run_id = r.previous_run_id
)
SELECT team_id, run_id, COALESCE(n.published_ts, b.published_ts) AS published_ts,
       COALESCE(n.previous_run_id, b.previous_run_id) AS previous_run_id, invoice_id,
       CASE WHEN n.run_id IS NULL THEN 'DROPPED' WHEN b.run_id IS NULL THEN 'ADDED' ELSE 'KEPT' END AS change,
       n.rank AS rank, b.rank AS previous_rank
FROM now n FULL JOIN before b USING (team_id, run_id, invoice_id)
