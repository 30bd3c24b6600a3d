WITH dl AS (
  SELECT ndc11, brand_family, specialty_flag FROM drugs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), l AS (
  SELECT i.*, dl.brand_family FROM rebate_invoices i JOIN dl ON dl.ndc11 = i.ndc11
), g AS (SELECT DISTINCT manufacturer, brand_family, client_id FROM l),
c AS (
  SELECT *, ('0x' || SUBSTR(MD5(CONCAT_WS('|', '42', 'unmapped_ndc', COALESCE(CAST(manufacturer AS VARCHAR), CHR(0)), COALESCE(CAST(brand_family AS VARCHAR), CHR(0)), COALESCE(CAST(client_id AS VARCHAR), CHR(0)))), 1, 13))::BIGINT AS hh FROM g
  ORDER BY hh, manufacturer, brand_family, client_id LIMIT 3
), ci AS (SELECT *, ROW_NUMBER() OVER (ORDER BY hh, manufacturer, brand_family, client_id) - 1 AS i FROM c),
gl AS (
  SELECT ci.manufacturer, ci.brand_family, ci.client_id, ci.i, l.expected_rebate, l.invoice_quarter,
         CASE WHEN REGEXP_FULL_MATCH(l.invoice_quarter, '[0-9]{4}-Q[1-4]')
              THEN CAST(SUBSTR(l.invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(l.invoice_quarter, 7, 1) AS INTEGER) - 1
              ELSE 1073741824 END AS qi
  FROM ci JOIN l ON l.manufacturer = ci.manufacturer AND l.brand_family IS NOT DISTINCT FROM ci.brand_family
               AND l.client_id = ci.client_id
), per AS (
  SELECT manufacturer, brand_family, client_id, i, QUANTILE_CONT(expected_rebate, 0.5) FILTER (WHERE expected_rebate > 0) AS med,
         ARG_MIN(invoice_quarter, (qi, invoice_quarter)) AS q
  FROM gl GROUP BY 1, 2, 3, 4
), m AS (
  SELECT MAX(CAST(ndc11 AS DECIMAL(20,0))) FILTER (WHERE REGEXP_FULL_MATCH(ndc11, '[0-9]+')) AS m FROM rebate_invoices
)
SELECT p.manufacturer, p.brand_family, p.client_id,
       LPAD(CAST(CAST(GREATEST(COALESCE(m.m, 10000000000) + 601, 10000000900) + p.i AS DECIMAL(20,0)) AS VARCHAR), 11, '0') AS ndc11,
       p.q AS invoice_quarter, 1.0 AS invoiced_utilization, p.med AS expected_rebate, 0.0 AS actual_rebate,
       p.med AS estimated_impact
FROM per p, m
