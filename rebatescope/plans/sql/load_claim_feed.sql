WITH c AS (SELECT * FROM rx_claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY arrival_ts) = 1)
SELECT claim_id, original_claim_id, member_id, group_id, ndc11, fill_date, paid_date, arrival_ts, days_supply, quantity,
       channel, line_of_business, secondary_payer, exclusion_reason, plan_paid, gross_drug_cost, claim_status
FROM c
WHERE member_id IS NOT NULL AND COALESCE(REGEXP_FULL_MATCH(ndc11, '[0-9]{11}'), FALSE)
  AND COALESCE(fill_date <= DATE '2025-12-31', FALSE) AND COALESCE(days_supply > 0 AND days_supply <= 365, FALSE)
  AND COALESCE(quantity > 0, FALSE) AND COALESCE(plan_paid >= 0, FALSE) AND COALESCE(gross_drug_cost >= 0, FALSE)
  AND COALESCE(plan_paid <= gross_drug_cost + 0.01, FALSE)
  AND COALESCE(channel IN ('retail', 'mail', 'specialty'), FALSE)
  AND COALESCE(claim_status IN ('paid', 'reversed', 'adjusted', 'pending'), FALSE)
  AND (line_of_business IS NULL OR line_of_business IN ('Commercial', 'Medicare', 'Medicaid', 'Exchange'))
