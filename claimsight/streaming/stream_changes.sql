-- uses: apply_changes
SELECT * FROM apply_changes
