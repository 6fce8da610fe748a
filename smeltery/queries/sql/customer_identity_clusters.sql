-- The smallest account that each account can reach, stepping from accounts to their traits and back.
WITH RECURSIVE accounts(customer_id, full_name, email, address) AS (
    SELECT DISTINCT customer_id,
           translate(nullif(regexp_replace(trim(COLUMNS('full_name|email|address'), ' '), ' +', ' ', 'g'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM raw_customers
    WHERE customer_id IS NOT NULL
),
traits(customer_id, trait) AS (
    SELECT customer_id, [email] FROM accounts WHERE contains(email, '@')
    UNION
    SELECT customer_id, [full_name, address] FROM accounts WHERE full_name IS NOT NULL AND address IS NOT NULL
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY trait) AS hub FROM traits),
links(source, target) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reach(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT origin, target FROM reach JOIN links ON source = customer_id WHERE origin < target
),
clusters AS (SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters
