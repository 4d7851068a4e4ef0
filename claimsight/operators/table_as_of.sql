-- Claims with only the changes committed by 2026-12-15 00:00:00.
WITH ev AS (
  SELECT DISTINCT ON (_seq) * FROM change_events WHERE source_table = 'claims' AND _ts <= TIMESTAMP '2026-12-15 00:00:00'
  ORDER BY _seq, received_at
), ok AS (
  SELECT * FROM ev
  WHERE _op IN ('I', 'U', 'D') AND CASE
    WHEN row_image IS NULL OR NOT json_valid(row_image) OR json_type(row_image) <> 'OBJECT' THEN false
    ELSE TRY_CAST(json_extract_string(row_image, '$.claim_id') AS BIGINT) IS NOT DISTINCT FROM row_key
  END
), known AS (
  SELECT claim_id AS k FROM claims UNION SELECT row_key FROM ok WHERE _op = 'I'
), valid AS (
  SELECT * FROM ok WHERE _op = 'I' OR row_key IN (SELECT k FROM known)
), per_key AS (
  SELECT row_key, arg_max(row_image, _seq) AS img, arg_max(_op, _seq) AS op,
         max(_seq) AS seq, min(received_at) AS first_rx, max(received_at) AS last_rx
  FROM valid GROUP BY row_key
), j AS (
  SELECT coalesce(c.claim_id, e.row_key) AS claim_id, c.*, e.*
  FROM claims c FULL OUTER JOIN per_key e ON c.claim_id = e.row_key
)
SELECT claim_id,
  CASE WHEN seq IS NULL THEN claim_number ELSE json_extract_string(img, '$.claim_number') END AS claim_number,
  CASE WHEN seq IS NULL THEN policy_id ELSE CAST(json_extract_string(img, '$.policy_id') AS BIGINT) END AS policy_id,
  CASE WHEN seq IS NULL THEN customer_id ELSE CAST(json_extract_string(img, '$.customer_id') AS BIGINT) END AS customer_id,
  CASE WHEN seq IS NULL THEN incident_date ELSE CAST(json_extract_string(img, '$.incident_date') AS DATE) END AS incident_date,
  CASE WHEN seq IS NULL THEN reported_date ELSE CAST(json_extract_string(img, '$.reported_date') AS DATE) END AS reported_date,
  CASE WHEN seq IS NULL THEN claim_type ELSE json_extract_string(img, '$.claim_type') END AS claim_type,
  CASE WHEN seq IS NULL THEN description ELSE json_extract_string(img, '$.description') END AS description,
  CASE WHEN seq IS NULL THEN estimated_amount ELSE CAST(json_extract_string(img, '$.estimated_amount') AS DECIMAL(12,2)) END AS estimated_amount,
  CASE WHEN seq IS NULL THEN approved_amount ELSE CAST(json_extract_string(img, '$.approved_amount') AS DECIMAL(12,2)) END AS approved_amount,
  CASE WHEN seq IS NULL THEN status ELSE json_extract_string(img, '$.status') END AS status,
  CASE WHEN seq IS NULL THEN priority ELSE json_extract_string(img, '$.priority') END AS priority,
  CASE WHEN seq IS NULL THEN adjuster_id ELSE CAST(json_extract_string(img, '$.adjuster_id') AS BIGINT) END AS adjuster_id,
  CASE WHEN seq IS NULL THEN fraud_flag ELSE CAST(json_extract_string(img, '$.fraud_flag') AS INTEGER) END AS fraud_flag,
  CASE WHEN seq IS NULL THEN CAST(created_at AS TIMESTAMP) ELSE CAST(json_extract_string(img, '$.created_at') AS TIMESTAMP) END AS created_at,
  CASE WHEN seq IS NULL THEN CAST(updated_at AS TIMESTAMP) ELSE CAST(json_extract_string(img, '$.updated_at') AS TIMESTAMP) END AS updated_at,
  coalesce(_inserted_at, first_rx) AS _inserted_at,
  greatest(_updated_at, last_rx) AS _updated_at,
  CASE WHEN seq IS NULL THEN _deleted ELSE op = 'D' END AS _deleted,
  seq AS _seq
FROM j
