WITH r AS (
  SELECT DISTINCT request_id, attempt, replied_at, http_status, body FROM model_replies
), u AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
              AND json_type(body, '$.content[0].text') = 'VARCHAR'
         THEN json_extract_string(body, '$.content[0].text') END AS answer FROM r)
SELECT request_id, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       arg_max(answer, attempt) FILTER (WHERE answer IS NOT NULL) AS answer,
       arg_max(replied_at, attempt) FILTER (WHERE answer IS NOT NULL) AS answered_at
FROM u GROUP BY request_id
