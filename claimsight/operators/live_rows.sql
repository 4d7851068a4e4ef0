-- Claims that are not soft-deleted (NULL flag counts as live).
SELECT * FROM claims WHERE _deleted IS NOT TRUE
