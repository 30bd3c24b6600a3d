WITH pool AS (
WITH p AS (
  SELECT ndc11, client_id, SUM(expected_rebate) AS total_expected FROM rebate_invoices WHERE expected_rebate > 0 GROUP BY 1, 2
), r AS (
  SELECT ROW_NUMBER() OVER (ORDER BY total_expected DESC, ndc11, client_id) AS rank, ndc11, client_id, total_expected,
         COUNT(*) OVER () AS n FROM p
)
SELECT rank::BIGINT AS rank, ndc11, client_id, total_expected FROM r WHERE rank <= GREATEST(3, FLOOR(0.2 * n))
), c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'yield_collapse', COALESCE(CAST(ndc11 AS VARCHAR), CHR(0)), COALESCE(CAST(client_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT AS hh FROM pool ORDER BY hh, ndc11, client_id LIMIT 3
)
SELECT c.ndc11, c.client_id, '2024-Q3' AS quarter, 'ndc_group_quarter' AS entity_type,
       'REBATE_YIELD_COLLAPSE' AS anomaly_type, TRUE AS recoverable, SUM(i.expected_rebate) * 0.7 AS estimated_impact
FROM c JOIN rebate_invoices i ON i.ndc11 = c.ndc11 AND i.client_id = c.client_id AND i.invoice_quarter = '2024-Q3'
GROUP BY c.ndc11, c.client_id
