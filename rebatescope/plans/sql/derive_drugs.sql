WITH n AS (
  SELECT DISTINCT ndc11 FROM rx_claims WHERE REGEXP_FULL_MATCH(ndc11, '[0-9]{11}')
), r AS (
  SELECT ndc11, ROW_NUMBER() OVER (ORDER BY ndc11) - 1 AS rk FROM n
), d AS (
  SELECT ndc11, rk, ['04000000', '08370000', '12740000', '16110000', '20480000', '24850000', '28220000', '32590000', '36960000', '40330000', '44700000', '48070000', '52440000', '56810000', '60180000', '64550000', '68920000', '72290000', '76660000', '80030000'][CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'class', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 20) AS INTEGER) + 1] AS gpi_class,
         ['Alder Pharma', 'Birch Labs', 'Cedar Biologics', 'Dogwood Health', 'Elm Therapeutics', 'Fir Pharma', 'Ginkgo Labs', 'Hazel Biologics', 'Ironwood Health', 'Juniper Therapeutics', 'Kapok Pharma', 'Linden Labs', 'Maple Biologics', 'Nutmeg Health', 'Oak Therapeutics', 'Pine Pharma', 'Quince Labs', 'Rowan Biologics', 'Spruce Health', 'Tamarind Therapeutics'][CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'manufacturer', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 20) AS INTEGER) + 1] AS manufacturer,
         CAST(DATE '2023-01-01' + CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'start', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 900) AS INTEGER) AS DATE) AS s
  FROM r
)
SELECT ndc11, 'Brand' || LPAD(CAST(CAST(FLOOR(rk / 5) AS BIGINT) AS VARCHAR), 5, '0') AS brand_family, manufacturer, gpi_class,
       gpi_class IN ('04000000', '08370000', '12740000', '16110000') OR (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'specialty', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.15 AS specialty_flag,
       CASE WHEN gpi_class IN ('04000000', '08370000', '12740000', '16110000')
            THEN CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'package', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.3333333333333333 THEN 1.0 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'package', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.6666666666666666 THEN 10.0 ELSE 100.0 END
            ELSE CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'package', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.3333333333333333 THEN 30.0 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'package', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.6666666666666666 THEN 60.0 ELSE 90.0 END
       END AS package_size,
       s AS effective_date_start,
       LEAST(CAST(s + 1 + CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'end', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 500) AS INTEGER) AS DATE), DATE '2026-12-31') AS effective_date_end,
       CAST(DATE '2020-01-01' + CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'launch', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 1461) AS INTEGER) AS DATE) AS launch_date
FROM d
