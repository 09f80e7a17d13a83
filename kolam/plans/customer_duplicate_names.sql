-- Name keys shared by two or more customers.
WITH k AS (SELECT id, name, trim(regexp_replace(lower(name), '[^\p{L}\p{N}]+', ' ', 'g')) AS name_key FROM customers)
SELECT name_key, count(*) AS customers, min(id) AS min_id, max(id) AS max_id, count(DISTINCT name) AS spellings
FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key HAVING count(*) >= 2
