-- The archive's quantity-weighted price per minute and listing.
SELECT window_start, base, quote, venue, sum(price * quantity) / sum(quantity) AS price,
       sum(quantity) AS volume, sum(price * quantity) AS turnover
FROM usable_trades
GROUP BY window_start, base, quote, venue
