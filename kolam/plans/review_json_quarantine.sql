-- Review records whose payload cannot be used, with the reason.
WITH r AS (SELECT record_id, payload, received_at,
  CASE WHEN payload IS NULL OR trim(payload) = '' OR NOT json_valid(payload) THEN 'malformed'
       WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(payload, '$.review_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'missing_id'
  END AS reason FROM review_records)
SELECT * FROM r WHERE reason IS NOT NULL
