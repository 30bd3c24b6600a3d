WITH l AS (
  SELECT *, COALESCE(actual_rebate, 0) AS a,
         CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER) * 4 + CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) - 1 AS qidx,
         LAST_DAY(MAKE_DATE(CAST(SUBSTR(invoice_quarter, 1, 4) AS INTEGER), CAST(SUBSTR(invoice_quarter, 7, 1) AS INTEGER) * 3, 1)) AS qend
  FROM rebate_invoices WHERE REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]') AND expected_rebate > 0
), h AS (
  SELECT x.invoice_id, AVG(y.a / y.expected_rebate) AS past FROM l x JOIN l y
    ON y.ndc11 = x.ndc11 AND y.client_id = x.client_id AND y.qidx < x.qidx GROUP BY 1
), d AS (
  SELECT ndc11, brand_family FROM drugs QUALIFY ROW_NUMBER() OVER (PARTITION BY ndc11 ORDER BY effective_date_start DESC) = 1
), c AS (
  SELECT l.*, d.brand_family, h.past FROM l LEFT JOIN d ON d.ndc11 = l.ndc11 LEFT JOIN h ON h.invoice_id = l.invoice_id
  WHERE l.a < l.expected_rebate
), k AS (
  SELECT c.invoice_id, x.contract_id, x.rebate_basis FROM c JOIN rebate_contracts x
    ON LOWER(TRIM(x.brand_family)) = LOWER(TRIM(c.brand_family)) AND x.client_id = c.client_id
   AND x.effective_date_start <= c.qend
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.invoice_id ORDER BY x.effective_date_start DESC, x.contract_seq, x.contract_id) = 1
), j AS (
  SELECT c.*, k.contract_id, k.rebate_basis, c.expected_rebate - c.a AS gap, c.a / c.expected_rebate AS real
  FROM c LEFT JOIN k ON k.invoice_id = c.invoice_id
)
SELECT invoice_id, CAST(ROUND(gap, 2) AS DECIMAL(18,2)) AS gap, real AS realization, contract_id, past AS past_realization,
  COALESCE(brand_family, 'Unknown brand') || ' ' || ndc11 || ' for client ' || client_id || ', ' || invoice_quarter
  || ': expected $' || CAST(CAST(ROUND(expected_rebate, 2) AS DECIMAL(18,2)) AS VARCHAR)
  || ', received $' || CAST(CAST(ROUND(a, 2) AS DECIMAL(18,2)) AS VARCHAR)
  || ', short $' || CAST(CAST(ROUND(gap, 2) AS DECIMAL(18,2)) AS VARCHAR)
  || ' (' || CAST(CAST(ROUND(real * 100, 1) AS DECIMAL(10,1)) AS VARCHAR) || '% realized); '
  || CASE WHEN contract_id IS NULL THEN 'no contract on file'
          ELSE 'contract ' || CAST(contract_id AS VARCHAR) || ' (' || COALESCE(rebate_basis, 'unknown basis') || ')' END
  || '; ' || CASE WHEN past IS NULL THEN 'no earlier quarters'
                  ELSE CAST(CAST(ROUND(past * 100, 1) AS DECIMAL(10,1)) AS VARCHAR) || '% realized on average before' END
  || '; next: ' || CASE WHEN contract_id IS NULL THEN 'confirm whether a contract covers this product and client'
                        WHEN a = 0 THEN 'open a dispute for the unpaid rebate'
                        WHEN real < 0.75 THEN 'request a rebate recalculation from the manufacturer'
                        ELSE 'review the short payment with the manufacturer' END || '.' AS explanation
FROM j
