WITH l AS (
  SELECT invoice_id, actual_rebate / expected_rebate AS value FROM rebate_invoices
  WHERE expected_rebate > 0 AND actual_rebate IS NOT NULL
), s AS (
  SELECT AVG(value) AS m, STDDEV_SAMP(value) AS sd, QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.75) AS q3,
         QUANTILE_CONT(value, 0.01) AS lo, QUANTILE_CONT(value, 0.99) AS hi FROM l
)
SELECT invoice_id, value, COALESCE(sd <> 0 AND ABS(value - m) / sd > 3, FALSE) AS z_flag,
       value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) AS iqr_flag, value < lo OR value > hi AS pct_flag
FROM l, s
