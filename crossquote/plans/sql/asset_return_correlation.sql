WITH moves AS (
    SELECT p.window_start, p.base, p.quote, round(ln(p.rate / b.rate), 9) AS log_return
    FROM pair_rates p JOIN pair_rates b
      ON p.base = b.base AND p.quote = b.quote AND p.window_start = b.window_start + INTERVAL 1 MINUTE
)
SELECT quote, a.base AS first_base, b.base AS second_base, count(*) AS sample_count,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves a JOIN moves b USING (window_start, quote)
WHERE a.base < b.base
GROUP BY ALL HAVING count(*) >= 10
