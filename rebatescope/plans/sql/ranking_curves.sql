WITH l AS (
  SELECT *, expected_rebate - COALESCE(actual_rebate, 0) AS score FROM rebate_invoices
  WHERE expected_rebate > 0 AND REGEXP_FULL_MATCH(invoice_quarter, '[0-9]{4}-Q[1-4]')
), m AS (
  SELECT l.invoice_id, COUNT(*) AS c, SUM(a.estimated_impact) AS imp FROM l JOIN anomaly_labels a
    ON a.ndc11 <> '' AND a.ndc11 = l.ndc11 AND a.client_id = l.client_id AND a.quarter = l.invoice_quarter
   AND (LOWER(TRIM(COALESCE(a.channel, ''))) = '' OR LOWER(TRIM(a.channel)) = LOWER(TRIM(l.channel)))
  GROUP BY 1
), s AS (
  SELECT l.invoice_id, l.score, m.c IS NOT NULL AS hit, COALESCE(m.imp, 0) AS imp,
         ROW_NUMBER() OVER (ORDER BY l.score DESC NULLS LAST, l.invoice_id) AS rk
  FROM l LEFT JOIN m ON m.invoice_id = l.invoice_id
), t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE hit) AS p, SUM(imp) AS ti FROM s), cum AS (
  SELECT s.*, SUM(hit::INTEGER) OVER (ORDER BY rk) AS ch FROM s
), ap AS (SELECT AVG(ch / rk::DOUBLE) FILTER (WHERE hit) AS ap FROM cum),
bys AS (
  SELECT score, SUM(hit::INTEGER) AS tp, SUM((NOT hit)::INTEGER) AS fp FROM s GROUP BY score
), cs AS (
  SELECT *, SUM(tp) OVER (ORDER BY score DESC NULLS LAST) AS ctp, SUM(fp) OVER (ORDER BY score DESC NULLS LAST) AS cfp
  FROM bys
), pr AS (
  SELECT SUM((tp / NULLIF((SELECT p FROM t), 0)) * (ctp / (ctp + cfp)::DOUBLE
             + CASE WHEN ctp - tp + cfp - fp = 0 THEN 1.0 ELSE (ctp - tp) / (ctp - tp + cfp - fp)::DOUBLE END) / 2.0) AS pr
  FROM cs
), roc AS (
  SELECT SUM(tp * ((SELECT n - p FROM t) - cfp + 0.5 * fp)) AS u FROM cs
), dec AS (
  SELECT COUNT(*) AS dn, SUM(hit::INTEGER) AS dh, SUM(imp) AS dd FROM s WHERE rk <= CEIL((SELECT n FROM t) / 10.0)
)
SELECT CASE WHEN t.p > 0 THEN ap.ap END AS average_precision,
       CASE WHEN t.p > 0 AND t.p < t.n THEN roc.u / (t.p * (t.n - t.p))::DOUBLE END AS roc_auc,
       CASE WHEN t.p > 0 THEN pr.pr END AS pr_auc,
       (dec.dh / NULLIF(dec.dn, 0)::DOUBLE) / NULLIF(t.p / NULLIF(t.n, 0)::DOUBLE, 0) AS lift_top_decile,
       COALESCE(dec.dd, 0) AS decile_dollars
FROM t, ap, pr, roc, dec
