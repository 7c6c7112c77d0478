SELECT window_start, base, quote, low_venue, high_venue, low_price, high_price,
       if(gap = 0, 0, high_price - low_price) AS diff, gap
FROM minute_gaps
