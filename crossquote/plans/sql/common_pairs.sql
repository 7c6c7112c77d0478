SELECT base, quote, count(*)::INTEGER AS venue_count, string_agg(venue, ' ' ORDER BY venue) AS venue_ids
FROM (SELECT DISTINCT base, quote, venue FROM listed_symbols)
GROUP BY ALL HAVING count(*) >= 2
