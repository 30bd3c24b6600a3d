WITH rel AS (
  SELECT 'claim_ndc' AS relation, ndc11 AS v, 'c' AS side FROM rx_claims UNION ALL SELECT 'claim_ndc', ndc11, 'p' FROM drugs
  UNION ALL SELECT 'invoice_ndc', ndc11, 'c' FROM rebate_invoices UNION ALL SELECT 'invoice_ndc', ndc11, 'p' FROM drugs
  UNION ALL SELECT 'formulary_ndc', ndc11, 'c' FROM formulary UNION ALL SELECT 'formulary_ndc', ndc11, 'p' FROM drugs
  UNION ALL SELECT 'contract_manufacturer', manufacturer, 'c' FROM rebate_contracts
  UNION ALL SELECT 'contract_manufacturer', manufacturer, 'p' FROM drugs
  UNION ALL SELECT 'contract_brand', brand_family, 'c' FROM rebate_contracts UNION ALL SELECT 'contract_brand', brand_family, 'p' FROM drugs
  UNION ALL SELECT 'payment_invoice', CAST(invoice_id AS VARCHAR), 'c' FROM rebate_payments
  UNION ALL SELECT 'payment_invoice', CAST(invoice_id AS VARCHAR), 'p' FROM rebate_invoices
  UNION ALL SELECT 'claim_member', member_id, 'c' FROM rx_claims UNION ALL SELECT 'claim_member', member_id, 'p' FROM enrollment
  UNION ALL SELECT 'medical_hcpcs', hcpcs, 'c' FROM medical_claims UNION ALL SELECT 'medical_hcpcs', hcpcs, 'p' FROM hcpcs_crosswalk
), d AS (
  SELECT relation, v, BOOL_OR(side = 'c') AS is_child, BOOL_OR(side = 'p') AS is_parent FROM rel WHERE v IS NOT NULL GROUP BY 1, 2
), o AS (
  SELECT relation, v, ROW_NUMBER() OVER (PARTITION BY relation ORDER BY v) AS rn FROM d WHERE is_child AND NOT is_parent
)
SELECT r.relation, COUNT(*) FILTER (WHERE d.is_child) AS child_values,
       COUNT(*) FILTER (WHERE d.is_child AND NOT d.is_parent) AS orphans,
       COALESCE((SELECT LIST(o.v ORDER BY o.v) FROM o WHERE o.relation = r.relation AND o.rn <= 20), []) AS examples
FROM (SELECT DISTINCT relation FROM rel) r LEFT JOIN d ON d.relation = r.relation
GROUP BY r.relation
