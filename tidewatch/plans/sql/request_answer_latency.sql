WITH r AS (
  SELECT DISTINCT request_id, attempt, replied_at, http_status, body FROM model_replies
), u AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
              AND json_type(body, '$.content[0].text') = 'VARCHAR'
         THEN json_extract_string(body, '$.content[0].text') END AS answer FROM r),
a AS (
  SELECT request_id, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         arg_max(replied_at, attempt) FILTER (WHERE answer IS NOT NULL) AS answered_at,
         min(replied_at) AS first_reply_at
  FROM u GROUP BY request_id
)
SELECT q.request_id, q.submitted_at, a.attempts, a.first_reply_at, a.answered_at,
       date_diff('second', q.submitted_at, a.answered_at) AS latency_seconds
FROM risk_requests q JOIN a ON q.request_id = a.request_id
