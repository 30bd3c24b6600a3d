SELECT invoice_id, 'missing_rebate' AS rule, 'high' AS severity, 0.9 AS recovery_likelihood FROM rebate_invoices
WHERE COALESCE(expected_rebate > 1000 AND actual_rebate = 0, FALSE)
UNION ALL
SELECT invoice_id, 'low_realization', 'medium', 0.7 FROM rebate_invoices
WHERE COALESCE(actual_rebate / NULLIF(expected_rebate, 0) < 0.80 AND expected_rebate > 5000, FALSE)
