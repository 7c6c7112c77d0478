SELECT concat_ws(',', strftime(window_start, '%Y-%m-%d %H:%M:%S'), base, quote, venue) AS msg_key, price
FROM closed_averages
