-- The delivered customers with trimmed text and the state in upper case.
SELECT * REPLACE (
    nullif(trim(full_name, ' '), '') AS full_name,
    nullif(trim(email, ' '), '') AS email,
    nullif(trim(address, ' '), '') AS address,
    nullif(trim(city, ' '), '') AS city,
    translate(nullif(trim(state, ' '), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS state
)
FROM raw_customers
