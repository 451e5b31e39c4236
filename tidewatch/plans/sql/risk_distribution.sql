WITH levels AS (
  SELECT * FROM (VALUES ('low', 1), ('medium', 2), ('high', 3), ('critical', 4)) t(risk_level, level_ord)
), counts AS (
  SELECT l.risk_level, l.level_ord, count(b.obs_seq) AS n
  FROM levels l LEFT JOIN bloom_measurements b ON b.risk_level = l.risk_level
  GROUP BY l.risk_level, l.level_ord
), dist AS (
  SELECT risk_level, n, 100e0 * n / (SELECT count(*) FROM bloom_measurements) AS share_pct,
         CAST(row_number() OVER (ORDER BY n DESC, level_ord) AS INTEGER) AS level_rank
  FROM counts
)
SELECT risk_level, n, share_pct, level_rank FROM dist
