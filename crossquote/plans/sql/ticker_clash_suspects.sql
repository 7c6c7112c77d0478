SELECT base, quote, low_venue, high_venue, count(*) AS shared_minutes,
       round(median(greatest(low_price, high_price) / least(low_price, high_price)), 9) AS median_ratio
FROM minute_gaps
GROUP BY ALL HAVING shared_minutes >= 3 AND median_ratio >= 1.2
