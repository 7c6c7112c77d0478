SELECT *, CASE WHEN slope > 0.000001 AND slope < 0.999999 THEN ln(0.5) / ln(slope) END AS half_life_minutes
FROM (
    SELECT base, quote, low_venue, high_venue, count(*) AS sample_count,
           regr_slope(later.gap, earlier.gap) AS slope, regr_intercept(later.gap, earlier.gap) AS intercept
    FROM minute_gaps later
    JOIN (SELECT * REPLACE (window_start + INTERVAL 1 MINUTE AS window_start) FROM minute_gaps) earlier
        USING (window_start, base, quote, low_venue, high_venue)
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT earlier.gap) > 1
)
