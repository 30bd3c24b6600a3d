WITH q AS (
  SELECT YEAR(fill_date) * 4 + QUARTER(fill_date) - 1 AS qidx, CONCAT(YEAR(fill_date), '-Q', QUARTER(fill_date)) AS quarter, ndc11
  FROM rx_claims
), quarters AS (SELECT DISTINCT qidx, quarter FROM q WHERE qidx IS NOT NULL),
present AS (SELECT DISTINCT qidx, quarter, ndc11 FROM q WHERE ndc11 IS NOT NULL),
pop AS (SELECT a.qidx, a.quarter FROM quarters a JOIN quarters b ON b.qidx = a.qidx - 1)
SELECT p.quarter, p.ndc11, 'NEW' AS change FROM present p JOIN pop ON pop.qidx = p.qidx
WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.qidx = p.qidx - 1 AND x.ndc11 = p.ndc11)
UNION ALL
SELECT pop.quarter, x.ndc11, 'GONE' FROM pop JOIN present x ON x.qidx = pop.qidx - 1
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.qidx = pop.qidx AND p.ndc11 = x.ndc11)
