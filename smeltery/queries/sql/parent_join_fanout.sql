-- The newest orders and items by their number of parent rows.
-- uses: child_rows
SELECT table_name, batch, copies, count(*) AS n_rows, count(*) * copies AS n_joined_rows
FROM child_rows
WHERE copies >= 1
GROUP BY table_name, batch, copies
