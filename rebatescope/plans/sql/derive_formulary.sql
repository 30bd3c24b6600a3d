WITH pairs AS (
  SELECT DISTINCT UPPER(TRIM(group_id)) AS client_id, ndc11 FROM rx_claims WHERE REGEXP_FULL_MATCH(ndc11, '[0-9]{11}')
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'formulary_pick', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0, client_id, ndc11) AS rk,
         COUNT(*) OVER () AS n FROM pairs
), d AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), rd AS (
  SELECT r.client_id, r.ndc11, d.brand_family FROM r LEFT JOIN d ON d.ndc11 = r.ndc11 WHERE r.rk <= FLOOR(0.7 * r.n)
), k AS (
  SELECT client_id, ndc11, brand_family, CAST(CASE WHEN ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'tier', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < 0.1 THEN 1 WHEN ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'tier', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < 0.30000000000000004 THEN 2 WHEN ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'tier', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < 0.65 THEN 3 WHEN ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'tier', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < 0.8500000000000001 THEN 4 WHEN ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'tier', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < 0.9500000000000001 THEN 5 ELSE 6 END AS INTEGER) AS tier
  FROM rd
), p AS (SELECT *, CASE WHEN tier <= 2 THEN 0.10 WHEN tier = 3 THEN 0.15 ELSE 0.25 END AS pr FROM k)
SELECT client_id, ndc11, COALESCE(brand_family, 'Unknown') AS brand_family, tier, tier <= 2 AS preferred_flag,
       ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'pa', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < pr AS pa_required, ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'st', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < pr AS st_required,
       ((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'ql', COALESCE(CAST(client_id AS VARCHAR), CHR(0)), COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0 < pr AS ql_required, DATE '2024-01-01' AS effective_date_start,
       DATE '2025-12-31' AS effective_date_end
FROM p
