-- Matching key for customer names.
SELECT id, name, trim(regexp_replace(lower(name), '[^\p{L}\p{N}]+', ' ', 'g')) AS name_key FROM customers
