-- The 20 claim files that best match the words water, ceiling and invoice.
WITH texts AS (
  SELECT claim_id, description AS text FROM claims WHERE _deleted IS NOT TRUE
  UNION ALL
  SELECT claim_id, notes FROM claim_payments p WHERE _deleted IS NOT TRUE
    AND claim_id IN (SELECT claim_id FROM claims WHERE _deleted IS NOT TRUE)
), words AS (
  SELECT claim_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM texts
), lengths AS (
  SELECT claim_id, count(*) AS l, avg(count(*)) OVER () AS a, count(*) OVER () AS n_files FROM words GROUP BY claim_id
), hits AS (
  SELECT claim_id, word, count(*) AS t, count(*) OVER (PARTITION BY word) AS n
  FROM words WHERE word IN ('water', 'ceiling', 'invoice') GROUP BY claim_id, word
), scored AS (
  SELECT claim_id, count(*) AS matched, round(sum(ln(1 + (n_files - n + 0.5) / (n + 0.5)) * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM hits JOIN lengths USING (claim_id) GROUP BY claim_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, claim_id) AS INTEGER) AS rank, claim_id, CAST(matched AS INTEGER) AS matched_words, score
FROM scored WHERE score > 0 ORDER BY rank LIMIT 20
