WITH documents AS (
    SELECT feed, frame_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM (
        SELECT 'binance' AS feed, frame_id, received_at, payload FROM binance_frames
        UNION ALL SELECT 'coinbase', frame_id, received_at, payload FROM coinbase_frames
        UNION ALL SELECT 'kraken', frame_id, received_at, payload FROM kraken_frames
    )
), kinds AS (
    SELECT feed, frame_id, received_at,
           CASE WHEN document IS NULL THEN 'broken'
                WHEN feed = 'binance' AND json_type(document, '$.data') = 'OBJECT' THEN 'trade'
                WHEN feed = 'coinbase' AND json_type(document, '$.type') = 'VARCHAR' THEN document ->> '$.type'
                WHEN feed = 'kraken' AND json_type(document, '$.event') = 'VARCHAR' THEN document ->> '$.event'
                WHEN feed = 'kraken' AND json_type(document, '$[#-2]') = 'VARCHAR' THEN document ->> '$[#-2]'
                ELSE 'other' END AS frame_kind
    FROM documents
    UNION ALL SELECT 'bitfinex', frame_id, received_at, kind FROM bitfinex_frames
    UNION ALL SELECT 'hitbtc', frame_id, received_at, kind FROM hitbtc_frames
)
SELECT feed, date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start, frame_kind,
       count(*) AS row_count, count(DISTINCT frame_id) AS frame_count
FROM kinds
GROUP BY ALL
