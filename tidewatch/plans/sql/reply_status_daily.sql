WITH r AS (SELECT DISTINCT request_id, attempt, replied_at, http_status, body FROM model_replies)
SELECT CAST(replied_at AS DATE) AS day, http_status, count(DISTINCT (request_id, attempt)) AS replies,
       count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE http_status = 200 AND attempt > 1) AS retried_ok
FROM r GROUP BY 1, 2
