SELECT window_start, base, quote, venue,
       sum(t.price * quantity) FILTER (is_old) / sum(quantity) FILTER (is_old) AS old_price,
       sum(t.price * quantity) / sum(quantity) AS price, count(*) FILTER (NOT is_old) AS new_trades,
       if(bool_or(is_old), 'revised', 'inserted') AS outcome
FROM usable_trades t
GROUP BY window_start, base, quote, venue HAVING new_trades > 0
