WITH c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), v AS (
  SELECT ndc11, COUNT(*) AS claim_count FROM c WHERE REGEXP_FULL_MATCH(ndc11, '[0-9]{11}') GROUP BY 1
), r AS (
  SELECT ndc11, claim_count, SUM(claim_count) OVER (ORDER BY ndc11) - claim_count AS off,
         (ROW_NUMBER() OVER (ORDER BY ndc11) - 1) < 0.15 * COUNT(*) OVER () AS expensive FROM v
), x AS (
  SELECT ndc11, expensive, 'C' || LPAD(CAST(CAST(off + j + 1 AS BIGINT) AS VARCHAR), 9, '0') AS claim_id
  FROM (SELECT r.*, UNNEST(GENERATE_SERIES(0, claim_count - 1)) AS j FROM r)
), ch AS (
  SELECT *, CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'channel', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.7 THEN 'retail' WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'channel', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.8999999999999999 THEN 'mail' ELSE 'specialty' END AS channel FROM x
), y AS (
  SELECT *, ROUND(-(CASE WHEN channel = 'retail' THEN 25.0 WHEN channel = 'mail' THEN 60.0 WHEN channel = 'specialty' THEN 800.0 ELSE 25.0 END) * CASE WHEN expensive THEN 8.0 ELSE 1.0 END * LN((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'paid1', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'paid2', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)), 2) AS plan_paid
  FROM ch
)
SELECT claim_id, 'M' || LPAD(CAST(CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'member', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 100000) AS BIGINT) AS VARCHAR), 7, '0') AS member_id,
       'G' || LPAD(CAST(CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'group', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 50) AS BIGINT) AS VARCHAR), 3, '0') AS group_id, ndc11,
       CAST(DATE '2024-01-01' + CAST(FLOOR((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'fill', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * 731) AS INTEGER) AS DATE) AS fill_date,
       CAST(CASE WHEN channel = 'retail' THEN CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.65 THEN 30 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.7000000000000001 THEN 60 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.8 THEN 84 ELSE 90 END WHEN channel = 'mail' THEN CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.2 THEN 30 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.25 THEN 60 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.45 THEN 84 ELSE 90 END WHEN channel = 'specialty' THEN CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.75 THEN 30 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.85 THEN 60 WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'days', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.9 THEN 84 ELSE 90 END END AS INTEGER) AS days_supply,
       ROUND(GREATEST(1.0, -15.0 * LN((((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'qty1', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) * (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'qty2', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))), 4) AS quantity, channel, plan_paid,
       ROUND(plan_paid * (1 + 0.5 * (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'gross', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)), 2) AS gross_drug_cost, CASE WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'status', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.92 THEN 'paid' WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'status', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.9400000000000001 THEN 'reversed' WHEN (((('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'status', COALESCE(CAST(claim_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) < 0.9700000000000001 THEN 'adjusted' ELSE 'pending' END AS claim_status
FROM y
