SELECT contract_id, 'MISSING_START' AS issue FROM rebate_contracts WHERE effective_date_start IS NULL
UNION ALL
SELECT contract_id, 'BAD_RATE' FROM rebate_contracts
WHERE (rebate_basis = 'PER_30_DAY_SCRIPT' AND (rebate_rate < 1 OR rebate_rate > 50))
   OR (rebate_basis = 'PERCENT_GROSS_COST' AND (rebate_rate < 0.10 OR rebate_rate > 0.40))
UNION ALL
SELECT DISTINCT a.contract_id, 'OVERLAP' FROM rebate_contracts a JOIN rebate_contracts b
  ON a.manufacturer = b.manufacturer AND a.brand_family = b.brand_family AND a.client_id = b.client_id
 AND a.contract_id <> b.contract_id AND a.effective_date_start IS NOT NULL AND b.effective_date_start IS NOT NULL
 AND a.effective_date_start <= COALESCE(b.effective_date_end, DATE '9999-12-31')
 AND b.effective_date_start <= COALESCE(a.effective_date_end, DATE '9999-12-31')
