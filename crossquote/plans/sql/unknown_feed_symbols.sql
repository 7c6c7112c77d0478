WITH sent AS (
    SELECT venue, document ->> '$.data.s' AS symbol, frame_id, received_at FROM binance_documents
    UNION
    SELECT 'hitbtc', symbol, frame_id, received_at FROM hitbtc_frames WHERE kind = 'updateTrades'
)
SELECT venue, symbol, count(*) AS frame_count, make_timestamp(epoch_us(min(received_at))) AS first_seen,
       make_timestamp(epoch_us(max(received_at))) AS last_seen
FROM sent
WHERE venue IS NOT NULL AND symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM file_lines WHERE file_name = venue || '.pair' AND line = symbol)
GROUP BY ALL
