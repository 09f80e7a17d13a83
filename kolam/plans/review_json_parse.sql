-- Typed columns of each valid review record (first received valid row per record id).
WITH v AS (SELECT * FROM review_records
           WHERE trim(payload) <> '' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
             AND json_type(payload, '$.review_id') IN ('BIGINT', 'UBIGINT')),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, payload COLLATE "C") = 1),
p AS (SELECT record_id, received_at,
        payload->>'$.order_number' AS order_number,
        CASE WHEN json_type(payload, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN CAST(payload->>'$.product_id' AS BIGINT) END AS product_id,
        CASE WHEN json_type(payload, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN CAST(payload->>'$.customer_id' AS BIGINT) END AS customer_id,
        TRY_CAST(trim(payload->>'$.rating') AS DOUBLE) AS r,
        payload->>'$.text' AS text,
        coalesce(try_strptime(payload->>'$.created_at', '%Y-%m-%dT%H:%M:%SZ'),
                 try_strptime(payload->>'$.created_at', '%d/%m/%Y %H:%M')) AS ts,
        payload->>'$.lang' AS lang,
        payload->>'$.meta.device' AS device,
        CASE WHEN json_type(payload, '$.meta.tags') = 'ARRAY' THEN CAST(json_extract(payload, '$.meta.tags') AS VARCHAR[]) END AS tags
      FROM f)
SELECT record_id, received_at, order_number, product_id, customer_id,
       CASE WHEN r BETWEEN 1 AND 5 AND r = floor(r) THEN CAST(r AS INTEGER) END AS rating,
       text, ts AT TIME ZONE 'UTC' AS created_at, lang, device, tags
FROM p
