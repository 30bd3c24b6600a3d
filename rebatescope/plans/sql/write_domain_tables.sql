SELECT 'rx_claims' AS table_name, COUNT(*)::BIGINT AS row_count, CAST(NULL AS DOUBLE) AS labelled_impact FROM rx_claims
UNION ALL SELECT 'drugs', COUNT(*), NULL FROM drugs
UNION ALL SELECT 'formulary', COUNT(*), NULL FROM formulary
UNION ALL SELECT 'rebate_contracts', COUNT(*), NULL FROM rebate_contracts
UNION ALL SELECT 'rebate_invoices', COUNT(*), NULL FROM rebate_invoices
UNION ALL SELECT 'anomaly_labels', COUNT(*), SUM(estimated_impact) FROM anomaly_labels
