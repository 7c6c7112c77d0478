-- The symbol lines that name a pair, with standard tickers.
WITH known(venue) AS (
    VALUES ('binance'), ('binance_jersey'), ('binance_us'), ('bitfinex'), ('coinbase'), ('hitbtc'), ('kraken')
), split AS (
    SELECT venue, p.line AS symbol, p.line_no,
           CASE WHEN venue = 'bitfinex' AND length(p.line) = 6 THEN [p.line[1:3], p.line[4:6]]
                WHEN venue = 'bitfinex' THEN string_split(p.line, ':')
                WHEN venue = 'coinbase' THEN string_split(p.line, '-')
                WHEN venue = 'kraken' THEN string_split(p.line, '/')
                WHEN venue = 'hitbtc' THEN [if(b.line = 'USD', 'USDT', b.line), if(q.line = 'USD', 'USDT', q.line)]
                ELSE [b.line, q.line] END AS tickers
    FROM known JOIN file_lines p ON p.file_name = venue || '.pair'
    LEFT JOIN file_lines b ON b.file_name = venue || '.base' AND b.line_no = p.line_no
    LEFT JOIN file_lines q ON q.file_name = venue || '.quote' AND q.line_no = p.line_no
)
SELECT venue, symbol, standard_ticker(tickers[1]) AS base, standard_ticker(tickers[2]) AS quote, line_no
FROM split
WHERE symbol <> '' AND len(tickers) = 2 AND tickers[1] <> '' AND tickers[2] <> ''
