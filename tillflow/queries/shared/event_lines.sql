-- The user events that are JSON objects.
SELECT seq, ingest_time, doc ->> 'userID' AS user_id, doc ->> 'eventTime' AS event_time,
       doc ->> 'eventType' AS event_type, doc ->> 'productID' AS product_text,
       TRY_CAST(regexp_extract(doc ->> 'productID', '^-?\d{1,18}$') AS BIGINT) AS product_id
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                     THEN TRY_CAST(payload AS JSON) END AS doc
      FROM user_events)
WHERE doc IS NOT NULL
