SELECT window_start, base, quote,
       max(price) FILTER (venue = 'binance') AS binance,
       max(price) FILTER (venue = 'binance_jersey') AS binance_jersey,
       max(price) FILTER (venue = 'binance_us') AS binance_us,
       max(price) FILTER (venue = 'bitfinex') AS bitfinex,
       max(price) FILTER (venue = 'coinbase') AS coinbase,
       max(price) FILTER (venue = 'hitbtc') AS hitbtc,
       max(price) FILTER (venue = 'kraken') AS kraken,
       count(price)::INTEGER AS venue_count
FROM winning_averages
WHERE venue IN ('binance', 'binance_jersey', 'binance_us', 'bitfinex', 'coinbase', 'hitbtc', 'kraken')
GROUP BY ALL HAVING count(price) > 0
