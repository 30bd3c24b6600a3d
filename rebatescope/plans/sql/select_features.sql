WITH l AS (
  SELECT i.*, COALESCE(i.actual_rebate, 0) AS a, i.ndc11 IN (SELECT ndc11 FROM drugs WHERE ndc11 IS NOT NULL) AS known
  FROM rebate_invoices i WHERE i.expected_rebate > 0
), f AS (
  SELECT a / (expected_rebate + 1e-9) AS f1, expected_rebate - a AS f2, expected_rebate / (invoiced_utilization + 1e-9) AS f3,
         disputed_rebate / (a + 1e-9) AS f4, paid_rebate / (a + 1e-9) AS f5, CASE WHEN known THEN 0.0 ELSE 1.0 END AS f6
  FROM l
), s AS (
  SELECT VAR_POP(f1) AS v1, VAR_POP(f2) AS v2, VAR_POP(f3) AS v3, VAR_POP(f4) AS v4, VAR_POP(f5) AS v5, VAR_POP(f6) AS v6,
         CORR(f1, f2) AS c12, CORR(f1, f3) AS c13, CORR(f1, f4) AS c14, CORR(f1, f5) AS c15, CORR(f1, f6) AS c16,
         CORR(f2, f3) AS c23, CORR(f2, f4) AS c24, CORR(f2, f5) AS c25, CORR(f2, f6) AS c26,
         CORR(f3, f4) AS c34, CORR(f3, f5) AS c35, CORR(f3, f6) AS c36, CORR(f4, f5) AS c45, CORR(f4, f6) AS c46,
         CORR(f5, f6) AS c56
  FROM f
), lv AS (
  SELECT *, COALESCE(v1 < 0.01, TRUE) AS l1, COALESCE(v2 < 0.01, TRUE) AS l2, COALESCE(v3 < 0.01, TRUE) AS l3,
         COALESCE(v4 < 0.01, TRUE) AS l4, COALESCE(v5 < 0.01, TRUE) AS l5, COALESCE(v6 < 0.01, TRUE) AS l6 FROM s
)
SELECT 'rebate_realization' AS feature, v1 AS variance, l1 AS low_variance, FALSE AS correlated_drop FROM lv
UNION ALL SELECT 'rebate_gap', v2, l2, COALESCE(NOT l2 AND NOT l1 AND ABS(c12) > 0.95, FALSE) FROM lv
UNION ALL SELECT 'rebate_per_util', v3, l3, COALESCE(NOT l3 AND ((NOT l1 AND ABS(c13) > 0.95) OR (NOT l2 AND ABS(c23) > 0.95)), FALSE) FROM lv
UNION ALL SELECT 'dispute_ratio', v4, l4, COALESCE(NOT l4 AND ((NOT l1 AND ABS(c14) > 0.95) OR (NOT l2 AND ABS(c24) > 0.95)
                                                          OR (NOT l3 AND ABS(c34) > 0.95)), FALSE) FROM lv
UNION ALL SELECT 'paid_ratio', v5, l5, COALESCE(NOT l5 AND ((NOT l1 AND ABS(c15) > 0.95) OR (NOT l2 AND ABS(c25) > 0.95)
                                                       OR (NOT l3 AND ABS(c35) > 0.95) OR (NOT l4 AND ABS(c45) > 0.95)), FALSE) FROM lv
UNION ALL SELECT 'is_unmapped_ndc', v6, l6, COALESCE(NOT l6 AND ((NOT l1 AND ABS(c16) > 0.95) OR (NOT l2 AND ABS(c26) > 0.95)
                                                           OR (NOT l3 AND ABS(c36) > 0.95) OR (NOT l4 AND ABS(c46) > 0.95)
                                                           OR (NOT l5 AND ABS(c56) > 0.95)), FALSE) FROM lv
