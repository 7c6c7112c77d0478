-- Binance frames with their venue, and their payload if it is JSON.
SELECT frame_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS document,
       CASE site WHEN 'com' THEN 'binance' WHEN 'je' THEN 'binance_jersey' WHEN 'us' THEN 'binance_us' END AS venue
FROM binance_frames
