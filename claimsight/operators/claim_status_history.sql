-- Per claim with insert or update events: status changes, final status, change window.
WITH ev AS (
  SELECT DISTINCT ON (_seq) * FROM change_events WHERE source_table = 'claims'
  ORDER BY _seq, received_at
), imgs AS (
  SELECT row_key AS claim_id, _seq, _ts, json_extract_string(row_image, '$.status') AS status,
         true AS is_event
  FROM ev WHERE _op IN ('I', 'U') AND json_valid(row_image) AND json_type(row_image) = 'OBJECT'
), seqd AS (
  SELECT * FROM imgs
  UNION ALL
  SELECT claim_id, NULL, NULL, status, false FROM claims
  WHERE claim_id IN (SELECT claim_id FROM imgs)
), w AS (
  SELECT *, lag(status) OVER (PARTITION BY claim_id ORDER BY _seq NULLS FIRST) AS prev,
         row_number() OVER (PARTITION BY claim_id ORDER BY _seq NULLS FIRST) AS rn
  FROM seqd
)
SELECT claim_id, count(*) FILTER (WHERE is_event) AS events,
       count(*) FILTER (WHERE is_event AND rn > 1 AND status IS DISTINCT FROM prev) AS status_changes,
       arg_max(status, _seq) AS final_status, min(_ts) AS first_change_at, max(_ts) AS last_change_at
FROM w GROUP BY claim_id
