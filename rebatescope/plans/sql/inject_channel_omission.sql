WITH sh AS (
WITH c AS (
  SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1
), g AS (
  SELECT ndc11, UPPER(TRIM(group_id)) AS client_id,
         CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter, LOWER(TRIM(channel)) AS channel,
         SUM(quantity) AS quantity
  FROM c WHERE ndc11 IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT *, quantity / NULLIF(SUM(quantity) OVER (PARTITION BY ndc11, client_id, quarter), 0) AS share FROM g
), c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'channel_omission', COALESCE(CAST(invoice_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT AS hh FROM rebate_invoices WHERE expected_rebate > 0
  ORDER BY hh, invoice_id LIMIT 4
), s AS (
  SELECT c.*, COALESCE(sh.share, 0.20) AS sp FROM c LEFT JOIN sh
    ON sh.ndc11 = c.ndc11 AND sh.client_id = c.client_id AND sh.quarter = c.invoice_quarter AND sh.channel = 'specialty'
)
SELECT invoice_id, 'retail' AS channel, invoiced_utilization * (1 - sp) AS invoiced_utilization,
       expected_rebate * (1 - sp) AS expected_rebate, actual_rebate * (1 - sp) AS actual_rebate,
       actual_rebate * (1 - sp) AS paid_rebate, 0.0 AS disputed_rebate FROM s
UNION ALL
SELECT invoice_id, 'specialty', invoiced_utilization * sp, expected_rebate * sp, 0.0, 0.0, 0.0 FROM s
