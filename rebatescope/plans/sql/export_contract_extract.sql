WITH k AS (SELECT * FROM rebate_contracts)
SELECT CAST(contract_id AS VARCHAR) AS contract_id, CAST(contract_seq AS VARCHAR) AS contract_seq, manufacturer, brand_family,
       NULLIF(client_id, '') AS client_id, STRFTIME(effective_date_start, '%Y-%m-%d') AS effective_date_start,
       STRFTIME(effective_date_end, '%Y-%m-%d') AS effective_date_end, rebate_basis,
       REGEXP_REPLACE(REGEXP_REPLACE(CAST(CAST(CAST(rebate_rate AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS rebate_rate,
       REGEXP_REPLACE(REGEXP_REPLACE(CAST(CAST(CAST(minimum_guarantee AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS minimum_guarantee,
       NULLIF(ARRAY_TO_STRING(channel_exclusions, '|'), '') AS channel_exclusions,
       NULLIF(ARRAY_TO_STRING(lob_exclusions, '|'), '') AS lob_exclusions,
       CASE WHEN requires_preferred THEN 'true' WHEN NOT requires_preferred THEN 'false' END AS requires_preferred,
       REGEXP_REPLACE(REGEXP_REPLACE(CAST(CAST(CAST(nonpreferred_rate AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '') AS nonpreferred_rate
FROM k
