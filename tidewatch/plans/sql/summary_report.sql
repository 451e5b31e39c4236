WITH m AS (
  SELECT obs_seq,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a, site_id, site_name,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability, risk_level, bloom_label, data_source,
         CASE WHEN isnan(sst) THEN NULL ELSE sst END AS sea_surface_temperature, CASE WHEN isnan(turbidity) THEN NULL ELSE turbidity END AS turbidity, CASE WHEN isnan(salinity) THEN NULL ELSE salinity END AS salinity
  FROM bloom_measurements
), levels AS (
  SELECT * FROM (VALUES ('low', 1), ('medium', 2), ('high', 3), ('critical', 4)) t(risk_level, level_ord)
), counts AS (
  SELECT l.risk_level, l.level_ord, count(b.obs_seq) AS n
  FROM levels l LEFT JOIN bloom_measurements b ON b.risk_level = l.risk_level
  GROUP BY l.risk_level, l.level_ord
), dist AS (
  SELECT risk_level, n, 100e0 * n / (SELECT count(*) FROM bloom_measurements) AS share_pct,
         CAST(row_number() OVER (ORDER BY n DESC, level_ord) AS INTEGER) AS level_rank
  FROM counts
), s AS (
  SELECT avg(chlorophyll_a) AS a, stddev_samp(chlorophyll_a) AS b, min(chlorophyll_a) AS c, max(chlorophyll_a) AS d FROM m
)
SELECT 1 AS line_no, printf('mean: %.2f mg/m3', a) AS line FROM s
UNION ALL SELECT 2, printf('std: %.2f mg/m3', b) FROM s
UNION ALL SELECT 3, printf('min: %.2f mg/m3', c) FROM s
UNION ALL SELECT 4, printf('max: %.2f mg/m3', d) FROM s
UNION ALL SELECT level_rank + 4, printf('%s: %d observations (%.1f%%)', risk_level, n, share_pct) FROM dist
