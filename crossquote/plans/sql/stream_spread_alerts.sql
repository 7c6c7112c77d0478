WITH edges AS (
    SELECT base, quote, window_start, round(max(price) / min(price) - 1, 9) AS edge
    FROM winning_averages
    WHERE price > 0 AND window_start + INTERVAL 2 MINUTE <= (SELECT max(window_start) FROM topic_averages)
    GROUP BY ALL HAVING count(*) > 1
), stretches AS (
    SELECT *, count(*) FILTER (edge < 0.005) OVER (
        PARTITION BY base, quote ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM edges
)
SELECT base, quote, min(window_start) FILTER (edge >= 0.01) AS opened_at,
       min(window_start) FILTER (edge < 0.005) AS cleared_at, max(edge) AS peak_edge
FROM stretches
GROUP BY base, quote, stretch HAVING max(edge) >= 0.01
