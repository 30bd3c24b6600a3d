WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1), di AS (
  SELECT ndc11, brand_family, effective_date_start AS ds,
         CASE WHEN LEAD(effective_date_start) OVER w IS NOT NULL
                   AND (effective_date_end IS NULL OR effective_date_end >= LEAD(effective_date_start) OVER w)
              THEN CAST(LEAD(effective_date_start) OVER w - INTERVAL 1 DAY AS DATE) ELSE effective_date_end END AS de
  FROM (SELECT * FROM drugs WHERE effective_date_start IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11, effective_date_start ORDER BY brand_family) = 1)
  WINDOW w AS (PARTITION BY ndc11 ORDER BY effective_date_start)
), p AS (
  SELECT c.claim_id, UPPER(TRIM(c.group_id)) AS client_id, c.ndc11, c.fill_date, d.brand_family,
         LOWER(TRIM(c.channel)) AS channel, c.line_of_business
  FROM c LEFT JOIN di d ON d.ndc11 = c.ndc11 AND d.ds <= c.fill_date AND (d.de IS NULL OR c.fill_date <= d.de)
  WHERE c.claim_status = 'paid'
), f AS (
  SELECT p.claim_id, f.preferred_flag FROM p JOIN formulary f
    ON f.client_id = p.client_id AND f.ndc11 = p.ndc11 AND f.effective_date_start <= p.fill_date
   AND (f.effective_date_end IS NULL OR p.fill_date <= f.effective_date_end)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.claim_id ORDER BY f.effective_date_start DESC, f.tier) = 1
), cand AS (
  SELECT p.claim_id, k.*, (k.client_id <> '') AS own FROM p JOIN rebate_contracts k
    ON LOWER(TRIM(k.brand_family)) = LOWER(TRIM(p.brand_family)) AND (k.client_id = p.client_id OR k.client_id = '')
   AND k.effective_date_start <= p.fill_date AND (k.effective_date_end IS NULL OR p.fill_date <= k.effective_date_end)
), best AS (
  SELECT claim_id, MAX(own::INTEGER) AS has_own FROM cand GROUP BY 1
), kept AS (
  SELECT cand.* FROM cand JOIN best USING (claim_id) WHERE cand.own::INTEGER = best.has_own
), n AS (SELECT claim_id, COUNT(DISTINCT contract_id) AS n FROM kept GROUP BY 1),
w AS (SELECT * FROM kept QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY contract_seq, contract_id) = 1),
j AS (
  SELECT p.*, COALESCE(f.preferred_flag, FALSE) AS pref, w.contract_id, COALESCE(n.n, 0) AS n, w.channel_exclusions,
         w.lob_exclusions, COALESCE(w.requires_preferred, FALSE) AS req, w.nonpreferred_rate, w.rebate_rate,
         w.contract_id IS NOT NULL AS has_k
  FROM p LEFT JOIN f USING (claim_id) LEFT JOIN w USING (claim_id) LEFT JOIN n USING (claim_id)
), r AS (
  SELECT *, CASE WHEN NOT has_k OR brand_family IS NULL THEN 'NO_CONTRACT'
                 WHEN channel IS NOT NULL AND COALESCE(LIST_CONTAINS(LIST_TRANSFORM(channel_exclusions, lambda x: LOWER(TRIM(x))), channel), FALSE) THEN 'CHANNEL_EXCLUDED'
                 WHEN line_of_business IS NOT NULL AND COALESCE(LIST_CONTAINS(lob_exclusions, line_of_business), FALSE) THEN 'LOB_EXCLUDED'
                 WHEN req AND NOT pref AND nonpreferred_rate IS NULL THEN 'NOT_PREFERRED' END AS reason
  FROM j
)
SELECT claim_id, contract_id, n::INTEGER AS match_count, n > 1 AS ambiguous, reason IS NULL AS eligible, reason,
       CASE WHEN reason IS NULL THEN CASE WHEN req AND NOT pref THEN nonpreferred_rate ELSE rebate_rate END END AS applied_rate
FROM r
