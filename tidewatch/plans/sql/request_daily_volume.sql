WITH v AS (
  SELECT request_id, site, start_date, end_date, user_question, submitted_at,
         (site IS NULL OR site = '' OR start_date IS NULL OR start_date = '' OR end_date IS NULL
          OR end_date = '' OR user_question IS NULL OR user_question = '') AS missing_fields,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')
              WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(start_date, '%Y-%m-%d %H:%M:%S') END AS start_ts,
         CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(end_date, '%Y-%m-%d')
              WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d') THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S') END AS end_ts
  FROM risk_requests
), ok AS (
  SELECT request_id, site, start_ts, end_ts FROM v
  WHERE site IS NOT NULL AND site <> '' AND start_ts IS NOT NULL AND end_ts IS NOT NULL
), f AS (
  SELECT submitted_at, missing_fields,
         ((start_date IS NOT NULL AND start_date <> '' AND start_ts IS NULL)
          OR (end_date IS NOT NULL AND end_date <> '' AND end_ts IS NULL)) AS invalid_date,
         coalesce(start_ts > end_ts, false) AS reversed
  FROM v
)
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE missing_fields) AS missing_fields,
       count(*) FILTER (WHERE invalid_date AND NOT missing_fields) AS invalid_date,
       count(*) FILTER (WHERE reversed AND NOT missing_fields AND NOT invalid_date) AS reversed
FROM f GROUP BY 1
