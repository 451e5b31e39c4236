WITH m AS (
  SELECT obs_seq, site_name, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d')
              WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN isnan(chlorophyll_a) THEN NULL ELSE chlorophyll_a END AS chlorophyll_a,
         CASE WHEN isnan(bloom_probability) THEN NULL ELSE bloom_probability END AS bloom_probability
  FROM bloom_measurements
), cov AS (
  SELECT site_name, CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi
  FROM m WHERE site_name IS NOT NULL AND ts IS NOT NULL GROUP BY site_name
), r AS (
  SELECT request_id, site, lo, hi,
         CAST(CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')
              WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS s,
         CAST(CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(end_date, '%Y-%m-%d')
              WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS e
  FROM risk_requests JOIN cov ON site = site_name
), b AS (
  SELECT request_id, site, least(greatest(coalesce(s, lo), lo), hi) AS s, least(greatest(coalesce(e, hi), lo), hi) AS e FROM r
), p AS (
  SELECT request_id, site, least(s, e) AS start_day, e AS end_day FROM b
)
SELECT request_id, start_day, end_day, count(m.obs_seq) AS "rows", max(m.obs_seq) AS obs_seq,
       arg_max(m.ts, m.obs_seq) AS "timestamp",
       arg_max(struct_pack(v := m.chlorophyll_a), m.obs_seq).v AS chlorophyll_a,
       arg_max(struct_pack(v := m.bloom_probability), m.obs_seq).v AS bloom_probability
FROM p LEFT JOIN m ON m.site_name = p.site AND CAST(m.ts AS DATE) BETWEEN start_day AND end_day
GROUP BY request_id, start_day, end_day
