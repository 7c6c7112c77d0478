-- Every message of the trade topic, with its fields and the first reason to reject it.
WITH fields AS (
    SELECT message_id, received_at, string_split(try(decode(msg_key)), ',') AS k,
           string_split(try(decode(msg_value)), ',') AS v
    FROM trade_messages
), parsed AS (
    SELECT *, real_time(k[1]) AS trade_time, finite_number(v[1]) AS price, finite_number(v[2]) AS quantity FROM fields
)
SELECT message_id, trade_time, k[2] AS base, k[3] AS quote, k[4] AS venue, price, quantity,
       2 * epoch_us(received_at) <= epoch_us(min(received_at) OVER ()) + epoch_us(max(received_at) OVER ())
           AS in_first_run,
       CASE WHEN (k[1] <> '' AND k[2] <> '' AND k[3] <> '' AND k[4] <> '') IS NOT TRUE THEN 'bad_key'
            WHEN trade_time IS NULL THEN 'bad_time'
            WHEN (v[1] <> '' AND v[2] <> '') IS NOT TRUE THEN 'bad_value'
            WHEN price IS NULL OR quantity IS NULL THEN 'bad_number' END AS reject_reason
FROM parsed
