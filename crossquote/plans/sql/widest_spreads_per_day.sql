WITH peaks AS (
    SELECT *, window_start::DATE AS trade_day FROM minute_gaps WHERE gap <> 0
    QUALIFY row_number() OVER (PARTITION BY trade_day, base, quote, low_venue, high_venue ORDER BY abs(gap) DESC,
    window_start) = 1
)
SELECT trade_day, low_venue, high_venue,
       row_number() OVER (PARTITION BY trade_day, low_venue, high_venue ORDER BY abs(gap) DESC, base, quote)::INTEGER
           AS place,
       base, quote, window_start, gap
FROM peaks
QUALIFY place <= 10
