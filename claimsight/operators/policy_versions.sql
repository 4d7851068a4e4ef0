-- Every version of every policy, from its landed row and the change events.
WITH ev AS (
  SELECT DISTINCT ON (_seq) _seq, _op, _ts, row_key, row_image AS j FROM change_events
  WHERE source_table = 'policies' AND json_valid(row_image) AND json_type(row_image) = 'OBJECT'
    AND TRY_CAST(json_extract_string(row_image, '$.policy_id') AS BIGINT) = row_key
  ORDER BY _seq, received_at
), states AS (
  SELECT policy_id, -1 AS _seq, _inserted_at AS t, coalesce(_deleted, false) AS deleted, policy_number, customer_id, product_type,
         coverage_amount, premium_amount, deductible, effective_date, expiration_date, status, underwriting_status, risk_score
  FROM policies
  UNION ALL
  SELECT row_key, _seq, _ts, _op = 'D', j->>'policy_number', CAST(j->>'customer_id' AS BIGINT), j->>'product_type',
         CAST(j->>'coverage_amount' AS DECIMAL(14, 2)), CAST(j->>'premium_amount' AS DECIMAL(10, 2)),
         CAST(j->>'deductible' AS DECIMAL(10, 2)), CAST(j->>'effective_date' AS DATE), CAST(j->>'expiration_date' AS DATE),
         j->>'status', j->>'underwriting_status', CAST(j->>'risk_score' AS DECIMAL(5, 2))
  FROM ev WHERE row_key IN (SELECT policy_id FROM policies UNION ALL SELECT row_key FROM ev WHERE _op = 'I')
), starts AS (
  SELECT * FROM (
    SELECT *, row(deleted, policy_number, customer_id, product_type, coverage_amount, premium_amount, deductible,
                  effective_date, expiration_date, status, underwriting_status, risk_score) AS image,
           lag(image) OVER w AS before, row_number() OVER w AS nth
    FROM states WINDOW w AS (PARTITION BY policy_id ORDER BY _seq))
  WHERE nth = 1 OR image IS DISTINCT FROM before
)
SELECT policy_id, row_number() OVER w AS version, t AS valid_from, lead(t) OVER w AS valid_to, deleted, policy_number, customer_id,
       product_type, coverage_amount, premium_amount, deductible, effective_date, expiration_date, status, underwriting_status, risk_score
FROM starts WINDOW w AS (PARTITION BY policy_id ORDER BY _seq)
