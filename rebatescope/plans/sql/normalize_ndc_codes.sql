WITH r AS (
  SELECT DISTINCT ndc11 AS raw_ndc FROM rx_claims WHERE ndc11 IS NOT NULL
), s AS (
  SELECT raw_ndc, REGEXP_REPLACE(raw_ndc, '^\s+|\s+$', '', 'g') AS s FROM r
), n AS (
  SELECT raw_ndc,
    CASE WHEN REGEXP_FULL_MATCH(s, '[0-9]{11}') THEN s
         WHEN REGEXP_FULL_MATCH(s, '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}') AND LENGTH(REPLACE(s, '-', '')) IN (10, 11)
         THEN LPAD(SPLIT_PART(s, '-', 1), 5, '0') || LPAD(SPLIT_PART(s, '-', 2), 4, '0') || LPAD(SPLIT_PART(s, '-', 3), 2, '0')
    END AS ndc11
  FROM s
)
SELECT raw_ndc, ndc11, ndc11 IS NOT NULL AS is_valid, SUBSTR(ndc11, 1, 9) AS ndc9, SUBSTR(ndc11, 1, 5) AS labeler FROM n
