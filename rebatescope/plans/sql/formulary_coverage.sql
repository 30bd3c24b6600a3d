WITH pairs AS (
  SELECT DISTINCT UPPER(TRIM(group_id)) AS client_id, ndc11 FROM rx_claims WHERE ndc11 IS NOT NULL
), cur AS (
  SELECT client_id, ndc11, preferred_flag, pa_required FROM formulary
  QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id, ndc11 ORDER BY effective_date_start DESC, tier ASC) = 1
), j AS (
  SELECT p.*, c.ndc11 IS NOT NULL AS covered, c.preferred_flag, c.pa_required
  FROM pairs p LEFT JOIN cur c ON c.client_id = p.client_id AND c.ndc11 = p.ndc11
)
SELECT COUNT(*) AS claimed_pairs, COUNT(*) FILTER (WHERE covered) AS covered_pairs,
       COUNT(*) FILTER (WHERE covered) / NULLIF(COUNT(*), 0)::DOUBLE AS coverage,
       COUNT(*) FILTER (WHERE covered AND preferred_flag) / NULLIF(COUNT(*) FILTER (WHERE covered), 0)::DOUBLE AS preferred_share,
       COUNT(*) FILTER (WHERE covered AND pa_required) / NULLIF(COUNT(*) FILTER (WHERE covered), 0)::DOUBLE AS pa_share
FROM j
