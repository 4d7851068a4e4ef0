-- Newest landed claims whose number matches the default pattern.
SELECT claim_id, claim_number, status, _inserted_at, _deleted
FROM claims WHERE claim_number LIKE 'CLM-%-9%'
ORDER BY claim_id DESC LIMIT 10
