WITH wide AS (
    SELECT *, if(gap > 0, low_venue, high_venue) AS cheaper_venue, window_start - to_minutes(row_number() OVER (
        PARTITION BY base, quote, low_venue, high_venue, gap > 0 ORDER BY window_start)) AS episode
    FROM minute_gaps WHERE abs(gap) >= 0.005
)
SELECT base, quote, low_venue, high_venue, min(window_start) AS first_minute, max(window_start) AS last_minute,
       count(*) AS minute_count, cheaper_venue, max(abs(gap)) AS peak_gap
FROM wide
GROUP BY base, quote, low_venue, high_venue, cheaper_venue, episode
