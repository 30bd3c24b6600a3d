SELECT 'drugs' AS table_name, 'ndc_format' AS rule, COUNT(*) FILTER (WHERE NOT COALESCE(REGEXP_FULL_MATCH(ndc11, '[0-9]{11}'), FALSE))::BIGINT AS violations FROM drugs
UNION ALL SELECT 'drugs', 'package_size', COUNT(*) FILTER (WHERE package_size <= 0) FROM drugs
UNION ALL SELECT 'drugs', 'date_order', COUNT(*) FILTER (WHERE effective_date_end IS NOT NULL AND effective_date_end <= effective_date_start) FROM drugs
UNION ALL SELECT 'formulary', 'ndc_format', COUNT(*) FILTER (WHERE NOT COALESCE(REGEXP_FULL_MATCH(ndc11, '[0-9]{11}'), FALSE)) FROM formulary
UNION ALL SELECT 'formulary', 'date_order', COUNT(*) FILTER (WHERE effective_date_end IS NOT NULL AND effective_date_end <= effective_date_start) FROM formulary
UNION ALL SELECT 'formulary', 'tier', COUNT(*) FILTER (WHERE tier < 1 OR tier > 6) FROM formulary
UNION ALL SELECT 'rebate_contracts', 'date_order', COUNT(*) FILTER (WHERE effective_date_end IS NOT NULL AND effective_date_end <= effective_date_start) FROM rebate_contracts
UNION ALL SELECT 'rebate_contracts', 'start_missing', COUNT(*) FILTER (WHERE effective_date_start IS NULL) FROM rebate_contracts
UNION ALL SELECT 'rebate_contracts', 'basis', COUNT(*) FILTER (WHERE NOT COALESCE(rebate_basis IN ('PER_30_DAY_SCRIPT', 'PERCENT_GROSS_COST', 'PER_UNIT', 'PMPM_GUARANTEE'), FALSE)) FROM rebate_contracts
UNION ALL SELECT 'rebate_contracts', 'negative', COUNT(*) FILTER (WHERE rebate_rate < 0 OR minimum_guarantee < 0) FROM rebate_contracts
UNION ALL SELECT 'rebate_contracts', 'pmpm_guarantee', COUNT(*) FILTER (WHERE rebate_basis = 'PMPM_GUARANTEE' AND minimum_guarantee IS NULL) FROM rebate_contracts
UNION ALL SELECT 'rebate_invoices', 'ndc_format', COUNT(*) FILTER (WHERE NOT COALESCE(REGEXP_FULL_MATCH(ndc11, '[0-9]{11}'), FALSE)) FROM rebate_invoices
UNION ALL SELECT 'rebate_invoices', 'quarter_format', COUNT(*) FILTER (WHERE NOT COALESCE(REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]'), FALSE)) FROM rebate_invoices
UNION ALL SELECT 'rebate_invoices', 'amount_null', COUNT(*) FILTER (WHERE invoiced_utilization IS NULL OR expected_rebate IS NULL OR actual_rebate IS NULL OR disputed_rebate IS NULL OR paid_rebate IS NULL) FROM rebate_invoices
UNION ALL SELECT 'rebate_invoices', 'amount_negative', COUNT(*) FILTER (WHERE invoiced_utilization < 0 OR expected_rebate < 0 OR actual_rebate < 0 OR disputed_rebate < 0 OR paid_rebate < 0) FROM rebate_invoices
UNION ALL SELECT 'rebate_invoices', 'paid_over_actual', COUNT(*) FILTER (WHERE paid_rebate > actual_rebate + 0.01) FROM rebate_invoices
UNION ALL SELECT 'rebate_invoices', 'disputed_over_actual', COUNT(*) FILTER (WHERE disputed_rebate > actual_rebate + 0.01) FROM rebate_invoices
UNION ALL SELECT 'anomaly_labels', 'quarter_format', COUNT(*) FILTER (WHERE NOT COALESCE(REGEXP_FULL_MATCH(quarter, '[0-9]{4}-Q[1-4]'), FALSE)) FROM anomaly_labels
UNION ALL SELECT 'anomaly_labels', 'impact_negative', COUNT(*) FILTER (WHERE estimated_impact < 0) FROM anomaly_labels
