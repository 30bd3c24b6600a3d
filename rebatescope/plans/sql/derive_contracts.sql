WITH cl AS (
  SELECT client_id, ROW_NUMBER() OVER (ORDER BY client_id) - 1 AS ci, COUNT(*) OVER () AS nc
  FROM (SELECT DISTINCT UPPER(TRIM(group_id)) AS client_id FROM rx_claims WHERE group_id IS NOT NULL)
), b AS (
  SELECT DISTINCT manufacturer, brand_family FROM drugs WHERE brand_family IS NOT NULL
), ag AS (
  SELECT manufacturer, brand_family, UNNEST(GENERATE_SERIES(1, CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'agreements', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 3) AS INTEGER) + 1)) AS _a
  FROM b
), t AS (
  SELECT ag.*, (SELECT MAX(nc) FROM cl) AS nc, CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'basis', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.4 THEN 'PER_30_DAY_SCRIPT' WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'basis', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.7 THEN 'PERCENT_GROSS_COST' WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'basis', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.8999999999999999 THEN 'PER_UNIT' ELSE 'PMPM_GUARANTEE' END AS rebate_basis,
         (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'rate', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS ur, (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'guarantee', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS ug, (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'clients', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS um, (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'client_start', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS us,
         (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'chan_ex', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS uce, (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'chan_pick', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS ucp, (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'lob_ex', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS ule, (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'lob_pick', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(_a AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) AS ulp
  FROM ag
), a AS (
  SELECT *, LEAST(nc, CAST(FLOOR(um * 21) AS INTEGER) + 10) AS m, CAST(FLOOR(us * nc) AS BIGINT) AS st,
         ROUND(CASE rebate_basis WHEN 'PER_30_DAY_SCRIPT' THEN 0.5 + 4.5 * ur WHEN 'PERCENT_GROSS_COST' THEN 0.05 + 0.15 * ur
                    WHEN 'PER_UNIT' THEN 0.10 + 0.90 * ur ELSE 0.0 END, 6) AS rebate_rate,
         CASE WHEN rebate_basis = 'PMPM_GUARANTEE' THEN ROUND(10000 + 90000 * ug, 2) END AS minimum_guarantee,
         CASE WHEN uce < 0.30 THEN [['retail', 'mail', 'specialty'][CAST(FLOOR(ucp * 3) AS INTEGER) + 1]] ELSE []::VARCHAR[] END AS channel_exclusions,
         CASE WHEN ule < 0.25 THEN [['Medicaid', 'Medicare', 'Commercial', 'Exchange'][CAST(FLOOR(ulp * 4) AS INTEGER) + 1]] ELSE []::VARCHAR[] END AS lob_exclusions
  FROM t
), r AS (
  SELECT a.*, cl.client_id FROM (SELECT a.*, UNNEST(GENERATE_SERIES(0, a.m - 1)) AS j FROM a) a
  JOIN cl ON cl.ci = (a.st + a.j) % a.nc
), s AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY manufacturer, brand_family, client_id ORDER BY _a) AS seq,
         ROW_NUMBER() OVER (ORDER BY manufacturer, brand_family, _a, client_id) AS cid FROM r
)
SELECT cid::BIGINT AS contract_id, seq::INTEGER AS contract_seq, manufacturer, brand_family, client_id,
       DATE '2024-01-01' AS effective_date_start, DATE '2025-12-31' AS effective_date_end, rebate_basis, rebate_rate,
       minimum_guarantee, channel_exclusions, lob_exclusions
FROM s
