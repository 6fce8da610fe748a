-- The batches with a missing gold folder.
-- uses: missing_gold_folders
SELECT batch, count(*) AS n_missing, string_agg(state, ',' ORDER BY state) AS missing_states
FROM missing_gold_folders
GROUP BY ALL
