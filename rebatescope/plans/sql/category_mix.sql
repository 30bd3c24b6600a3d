WITH v AS (
  SELECT 'rx_claims.channel' AS source, CAST(channel AS VARCHAR) AS value, COUNT(*) OVER () AS total FROM rx_claims
  UNION ALL SELECT 'rx_claims.days_supply', CAST(days_supply AS VARCHAR), COUNT(*) OVER () FROM rx_claims
  UNION ALL SELECT 'drugs.specialty_flag', CASE WHEN specialty_flag THEN 'true' WHEN NOT specialty_flag THEN 'false' END, COUNT(*) OVER () FROM drugs
  UNION ALL SELECT 'formulary.tier', CAST(tier AS VARCHAR), COUNT(*) OVER () FROM formulary
  UNION ALL SELECT 'rebate_contracts.rebate_basis', rebate_basis, COUNT(*) OVER () FROM rebate_contracts
)
SELECT source, value, COUNT(*) AS n, ROUND(100.0 * COUNT(*) / MAX(total), 1) AS pct
FROM v GROUP BY source, value
