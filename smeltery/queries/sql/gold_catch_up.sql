-- The facts of the batches with a missing gold folder.
-- uses: fact_sales, missing_gold_folders
SELECT * FROM fact_sales WHERE batch IN (SELECT batch FROM missing_gold_folders)
