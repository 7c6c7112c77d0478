WITH asked AS (
    SELECT * FROM winning_averages
    WHERE base = 'XBT' AND quote = 'USD' AND window_start >= '2023-11-04 23:50' AND window_start < '2023-11-11 23:50'
), points AS (
    SELECT 'averages' AS source_table, venue AS series, window_start, price AS amount FROM asked
    UNION ALL
    SELECT 'diffs', l.venue || ' ' || h.venue, window_start, h.price - l.price
    FROM asked l JOIN asked h USING (window_start)
    WHERE l.venue < h.venue AND l.price <> h.price
      AND l.venue IN (SELECT venue FROM venues) AND h.venue IN (SELECT venue FROM venues)
)
SELECT *, (row_number() OVER (PARTITION BY source_table, series ORDER BY window_start DESC))::INTEGER AS point_no
FROM points
