WITH l AS (
  SELECT i.*, i.ndc11 IN (SELECT ndc11 FROM drugs WHERE ndc11 IS NOT NULL) AS known,
         i.actual_rebate / (i.expected_rebate + 1e-9) AS real, i.expected_rebate - i.actual_rebate AS gap
  FROM rebate_invoices i WHERE i.expected_rebate > 0
), s AS (
  SELECT *, real - LAG(real) OVER (PARTITION BY ndc11, client_id ORDER BY invoice_quarter, channel NULLS FIRST, invoice_id) AS chg,
         AVG(gap) OVER () AS mean_gap
  FROM l
), f AS (
  SELECT COALESCE(real < 0.90, FALSE) AS low_realization, COALESCE(gap > mean_gap, FALSE) AS gap_above_mean,
         COALESCE(disputed_rebate > 0, FALSE) AS disputed, NOT known AS unmapped_ndc,
         COALESCE(COALESCE(chg, 0.0) < -0.40, FALSE) AS sharp_drop
  FROM s
)
SELECT 'low_realization' AS signal, COUNT(*) FILTER (WHERE low_realization) AS lines,
       COUNT(*) FILTER (WHERE low_realization) / COUNT(*)::DOUBLE AS rate FROM f
UNION ALL SELECT 'gap_above_mean', COUNT(*) FILTER (WHERE gap_above_mean), COUNT(*) FILTER (WHERE gap_above_mean) / COUNT(*)::DOUBLE FROM f
UNION ALL SELECT 'disputed', COUNT(*) FILTER (WHERE disputed), COUNT(*) FILTER (WHERE disputed) / COUNT(*)::DOUBLE FROM f
UNION ALL SELECT 'unmapped_ndc', COUNT(*) FILTER (WHERE unmapped_ndc), COUNT(*) FILTER (WHERE unmapped_ndc) / COUNT(*)::DOUBLE FROM f
UNION ALL SELECT 'sharp_drop', COUNT(*) FILTER (WHERE sharp_drop), COUNT(*) FILTER (WHERE sharp_drop) / COUNT(*)::DOUBLE FROM f
