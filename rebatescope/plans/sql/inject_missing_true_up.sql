WITH c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'missing_true_up', COALESCE(CAST(contract_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT AS hh FROM rebate_contracts
  WHERE rebate_basis = 'PMPM_GUARANTEE' AND minimum_guarantee > 0 ORDER BY hh, contract_id LIMIT 2
), a AS (
  SELECT manufacturer, client_id, SUM(COALESCE(actual_rebate, 0)) AS a FROM rebate_invoices
  WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]') AND invoice_quarter LIKE '2024%' GROUP BY 1, 2
)
SELECT c.contract_id, c.manufacturer, c.brand_family, c.client_id, '2024-Q4' AS quarter, '' AS ndc11,
       'contract' AS entity_type, 'GUARANTEE_TRUE_UP_MISSING' AS anomaly_type,
       CASE WHEN c.minimum_guarantee * 12.0 - COALESCE(a.a, 0) > 0 THEN c.minimum_guarantee * 12.0 - COALESCE(a.a, 0)
            ELSE 0.3 * c.minimum_guarantee * 12.0 END AS estimated_impact
FROM c LEFT JOIN a ON a.manufacturer = c.manufacturer AND a.client_id = c.client_id
