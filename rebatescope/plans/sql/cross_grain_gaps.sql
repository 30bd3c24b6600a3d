WITH d AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), n AS (
  SELECT d.brand_family, i.ndc11, i.client_id, i.invoice_quarter AS quarter, SUM(i.expected_rebate) AS e,
         SUM(COALESCE(i.actual_rebate, 0)) AS a
  FROM rebate_invoices i JOIN d ON d.ndc11 = i.ndc11
  WHERE REGEXP_FULL_MATCH(i.invoice_quarter, '[0-9]{4}-Q[1-4]') GROUP BY 1, 2, 3, 4
), b AS (
  SELECT brand_family, client_id, quarter, SUM(e) AS be, SUM(a) AS ba,
         COUNT(*) FILTER (WHERE e > 0 AND a / e < 0.80) AS flagged_ndcs
  FROM n GROUP BY 1, 2, 3
)
SELECT brand_family, client_id, quarter, flagged_ndcs, ba / NULLIF(be, 0) AS brand_realization
FROM b WHERE flagged_ndcs > 0 AND NOT COALESCE(be > 0 AND ba / NULLIF(be, 0) < 0.80, FALSE)
