SELECT window_start, base, quote, venue, price FROM closed_averages
