SELECT base, quote, venue,
       CASE WHEN seen IS NULL THEN 'silent' WHEN listed THEN 'active' ELSE 'unlisted' END AS coverage,
       coalesce(seen, 0) AS trade_count, last_trade_time
FROM (SELECT DISTINCT base, quote, venue, true AS listed FROM listed_symbols)
FULL JOIN (SELECT base, quote, venue, count(*) AS seen, max(trade_time) AS last_trade_time
FROM usable_trades GROUP BY ALL)
    USING (base, quote, venue)
