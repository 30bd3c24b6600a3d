WITH l AS (
  SELECT i.*, i.ndc11 IN (SELECT ndc11 FROM drugs WHERE ndc11 IS NOT NULL) AS known FROM rebate_invoices i
  WHERE i.expected_rebate > 0
), f AS (
  SELECT invoice_id, UNNEST([
    {'feature': 'rebate_realization', 'x': actual_rebate / (expected_rebate + 1e-9)},
    {'feature': 'rebate_gap', 'x': expected_rebate - actual_rebate},
    {'feature': 'rebate_per_util', 'x': expected_rebate / (invoiced_utilization + 1e-9)},
    {'feature': 'dispute_ratio', 'x': disputed_rebate / (actual_rebate + 1e-9)},
    {'feature': 'paid_ratio', 'x': paid_rebate / (actual_rebate + 1e-9)},
    {'feature': 'is_unmapped_ndc', 'x': CASE WHEN known THEN 0.0 ELSE 1.0 END}]) AS s
  FROM l
), lg AS (SELECT invoice_id, s.feature AS feature, s.x AS x FROM f),
med AS (SELECT feature, QUANTILE_CONT(x, 0.5) AS m FROM lg GROUP BY 1),
v AS (SELECT lg.invoice_id, lg.feature, COALESCE(lg.x, med.m, 0) AS x FROM lg LEFT JOIN med USING (feature)),
st AS (SELECT feature, COUNT(*) AS n, SKEWNESS(x) AS sk, STDDEV_POP(x) AS sd FROM v GROUP BY 1),
t AS (
  SELECT v.*, st.n, CASE WHEN COALESCE(st.sd, 0) = 0 THEN 0 ELSE st.sk END AS skew,
         COUNT(*) OVER (PARTITION BY v.feature ORDER BY v.x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         COUNT(*) OVER (PARTITION BY v.feature ORDER BY v.x RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ge
  FROM v JOIN st USING (feature)
), o AS (
  SELECT invoice_id, SUM(-LN(le / n)) AS ol, SUM(-LN(ge / n)) AS orr,
         SUM(-LN(CASE WHEN skew < 0 THEN le / n ELSE ge / n END)) AS oa
  FROM t GROUP BY 1
)
SELECT invoice_id, GREATEST(ol, orr, oa) AS score FROM o
