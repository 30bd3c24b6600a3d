SELECT 'rx_claims' AS table_name, 'rows' AS metric, CAST(COUNT(*) AS DOUBLE) AS value FROM rx_claims
UNION ALL
SELECT 'rx_claims', 'distinct_claim_id', CAST(COUNT(DISTINCT claim_id) AS DOUBLE) FROM rx_claims
UNION ALL
SELECT 'rx_claims', 'min_plan_paid', CAST(MIN(plan_paid) AS DOUBLE) FROM rx_claims
UNION ALL
SELECT 'rx_claims', 'max_plan_paid', CAST(MAX(plan_paid) AS DOUBLE) FROM rx_claims
UNION ALL
SELECT 'rx_claims', 'min_fill_date_year', CAST(YEAR(MIN(fill_date)) AS DOUBLE) FROM rx_claims
UNION ALL
SELECT 'rx_claims', 'max_fill_date_year', CAST(YEAR(MAX(fill_date)) AS DOUBLE) FROM rx_claims
UNION ALL
SELECT 'drugs', 'rows', CAST(COUNT(*) AS DOUBLE) FROM drugs
UNION ALL
SELECT 'drugs', 'distinct_ndc11', CAST(COUNT(DISTINCT ndc11) AS DOUBLE) FROM drugs
UNION ALL
SELECT 'formulary', 'rows', CAST(COUNT(*) AS DOUBLE) FROM formulary
UNION ALL
SELECT 'formulary', 'distinct_pairs', CAST(COUNT(DISTINCT (client_id, ndc11)) AS DOUBLE) FROM formulary
UNION ALL
SELECT 'rebate_contracts', 'rows', CAST(COUNT(*) AS DOUBLE) FROM rebate_contracts
UNION ALL
SELECT 'rebate_contracts', 'distinct_keys', CAST(COUNT(DISTINCT (manufacturer, brand_family, client_id)) AS DOUBLE) FROM rebate_contracts
UNION ALL
SELECT 'rebate_invoices', 'rows', CAST(COUNT(*) AS DOUBLE) FROM rebate_invoices
UNION ALL
SELECT 'rebate_invoices', 'expected_total', CAST(SUM(expected_rebate) AS DOUBLE) FROM rebate_invoices
UNION ALL
SELECT 'rebate_invoices', 'actual_total', CAST(SUM(actual_rebate) AS DOUBLE) FROM rebate_invoices
UNION ALL
SELECT 'rebate_invoices', 'paid_total', CAST(SUM(paid_rebate) AS DOUBLE) FROM rebate_invoices
UNION ALL
SELECT 'rebate_invoices', 'gap_total', CAST(SUM(expected_rebate) - SUM(actual_rebate) AS DOUBLE) FROM rebate_invoices
