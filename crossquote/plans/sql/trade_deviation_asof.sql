WITH marks AS (
    SELECT * FROM usable_trades WHERE venue = 'coinbase'
    QUALIFY trade_id = max(trade_id) OVER (PARTITION BY base, quote, trade_time)
), elsewhere AS (
    SELECT * FROM usable_trades WHERE venue <> 'coinbase'
), matched AS (
    SELECT t.trade_id, m.trade_id AS reference_trade_id, epoch_us(t.trade_time) - epoch_us(m.trade_time) AS age_micros,
           (t.price - m.price) / m.price AS deviation
    FROM elsewhere t ASOF JOIN marks m ON t.base = m.base AND t.quote = m.quote AND t.trade_time >= m.trade_time
)
SELECT t.trade_id, reference_trade_id, age_micros, deviation
FROM elsewhere t LEFT JOIN matched m ON m.trade_id = t.trade_id AND age_micros <= 60000000
