WITH listed AS (
    SELECT l.venue AS low_venue, h.venue AS high_venue, count(DISTINCT (base, quote)) AS pair_count
    FROM listed_symbols l JOIN listed_symbols h USING (base, quote) GROUP BY ALL
), traded AS (
    SELECT low_venue, high_venue, count(DISTINCT (base, quote)) AS pair_count, count(*) AS minute_count
    FROM minute_gaps GROUP BY ALL
)
SELECT low_venue, high_venue, coalesce(listed.pair_count, 0) AS listed_pairs,
       coalesce(traded.pair_count, 0) AS traded_pairs,
       coalesce(minute_count, 0) AS shared_minutes
FROM (SELECT l.venue AS low_venue, h.venue AS high_venue FROM venues l JOIN venues h ON l.venue < h.venue)
LEFT JOIN listed USING (low_venue, high_venue) LEFT JOIN traded USING (low_venue, high_venue)
