-- Each delivered batch's first file, and the last write to it in every layer that has finished all it should hold.
-- uses: batch_objects
WITH files AS (SELECT * FROM batch_objects WHERE regexp_full_match(path, 'Raw/[^/]+/[^/]+/[^/]+\.csv')),
lacking AS (
    SELECT batch, unnest(['Bronze', 'Silver']) AS layer, table_name AS name FROM files
    UNION SELECT batch, 'Gold', unnest(['CA', 'FL', 'GA', 'IL', 'MA', 'NC', 'NY', 'OH', 'TX', 'WA']) FROM files
    UNION SELECT batch, layer, coalesce(state, table_name) FROM batch_objects
    EXCEPT SELECT batch, layer, coalesce(state, table_name) FROM batch_objects WHERE suffix(path, '/_SUCCESS')
),
done AS (SELECT batch, layer, modified_at FROM batch_objects ANTI JOIN lacking USING (batch, layer))
SELECT *, trunc((epoch_us(gold_at) - epoch_us(first_file_at)) / 1000000)::BIGINT AS seconds_to_gold
FROM (
    SELECT batch, first_file_at,
           max(modified_at) FILTER (layer = 'Bronze') AS bronze_at,
           max(modified_at) FILTER (layer = 'Silver') AS silver_at,
           max(modified_at) FILTER (layer = 'Gold') AS gold_at
    FROM (SELECT batch, min(modified_at) AS first_file_at FROM files GROUP BY batch)
    LEFT JOIN done USING (batch)
    GROUP BY ALL
)
