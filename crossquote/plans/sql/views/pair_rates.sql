-- The archive's quantity-weighted price per minute and pair, over all venues.
SELECT window_start, base, quote, sum(price * quantity) / sum(quantity) AS rate
FROM usable_trades
GROUP BY window_start, base, quote
