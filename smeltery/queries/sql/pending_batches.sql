-- The raw and bronze folders without a counterpart in the next layer.
-- uses: discover_batches
SELECT *
FROM (
    SELECT if(layer = 'Raw', 'Bronze', 'Silver') AS layer, table_name, batch, n_objects, total_bytes
    FROM discover_batches AS source
    WHERE source.layer IN ('Raw', 'Bronze')
)
ANTI JOIN discover_batches USING (layer, table_name, batch)
