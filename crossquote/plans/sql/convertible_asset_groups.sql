WITH RECURSIVE links AS (
    SELECT venue, base AS asset, quote AS other FROM usable_trades UNION SELECT venue, quote, base FROM usable_trades
), reach(venue, asset, member) AS (
    SELECT DISTINCT venue, asset, asset FROM links
    UNION
    SELECT r.venue, r.asset, l.other FROM reach r JOIN links l ON l.venue = r.venue AND l.asset = r.member
)
SELECT venue, asset, min(member) AS group_asset, count(*) AS group_size,
       bool_or(member IN ('USD', 'USDT')) AS has_dollar
FROM reach
GROUP BY ALL
