-- Every message of the average topic, with its fields and the first reason to reject it.
WITH fields AS (
    SELECT message_id, received_at, msg_value,
           string_split(try(decode(msg_key)), ',') AS k, try(decode(msg_value)) AS price_text
    FROM average_messages
), parsed AS (
    SELECT *, date_trunc('minute', real_time(k[1])) AS window_start, finite_number(price_text) AS price FROM fields
)
SELECT message_id, received_at, window_start, k[2] AS base, k[3] AS quote, k[4] AS venue, price,
       2 * epoch_us(received_at) <= epoch_us(min(received_at) OVER ()) + epoch_us(max(received_at) OVER ())
           AS in_first_run,
       CASE WHEN (k[1] <> '' AND k[2] <> '' AND k[3] <> '' AND k[4] <> '') IS NOT TRUE THEN 'bad_key'
            WHEN window_start IS NULL THEN 'bad_time'
            WHEN msg_value IS NOT NULL AND price IS NULL THEN 'bad_number' END AS reject_reason
FROM parsed
