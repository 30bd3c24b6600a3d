WITH RECURSIVE c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), e AS (
  SELECT c.claim_id, CASE WHEN c.claim_status IN ('reversed', 'adjusted') AND o.claim_id IS NOT NULL
                               AND c.original_claim_id <> c.claim_id THEN c.original_claim_id END AS parent
  FROM c LEFT JOIN (SELECT DISTINCT claim_id FROM c) o ON o.claim_id = c.original_claim_id
), walk(claim_id, node, depth) AS (
  SELECT claim_id, claim_id, 0 FROM e
  UNION ALL
  SELECT w.claim_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.claim_id = w.node
  WHERE e.parent IS NOT NULL AND w.depth < 64
), roots AS (
  SELECT claim_id, ARG_MAX(node, depth) AS root FROM walk GROUP BY 1
), g AS (
  SELECT r.root, COUNT(*) AS versions,
         ARG_MAX(c.claim_id, (c.paid_date, c.arrival_ts, c.claim_id)) AS vid
  FROM roots r JOIN c ON c.claim_id = r.claim_id GROUP BY 1
)
SELECT g.root AS claim_id, g.vid AS version_claim_id, g.versions::INTEGER AS versions, c.fill_date, c.ndc11, c.group_id,
       c.days_supply, c.quantity, c.plan_paid, c.gross_drug_cost, c.claim_status
FROM g JOIN c ON c.claim_id = g.vid WHERE c.claim_status IN ('paid', 'adjusted')
