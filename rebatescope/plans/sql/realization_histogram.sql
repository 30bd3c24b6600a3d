WITH r AS (
  SELECT LEAST(GREATEST(actual_rebate / expected_rebate, 0.0), 1.1) AS r
  FROM rebate_invoices WHERE expected_rebate > 0 AND actual_rebate IS NOT NULL
), b AS (
  SELECT LEAST(CAST(FLOOR(r * 50 / 1.1) AS INTEGER), 49) AS bin, COUNT(*) AS lines FROM r GROUP BY 1
)
SELECT g.bin::INTEGER AS bin, g.bin * 1.1 / 50 AS lower, (g.bin + 1) * 1.1 / 50 AS upper,
       COALESCE(b.lines, 0)::BIGINT AS lines
FROM range(50) g(bin) LEFT JOIN b ON b.bin = g.bin
