-- The minute prices of the venues that have a fee rate.
SELECT *, price * (1 + fee_rate) AS cost, price * (1 - fee_rate) AS proceeds
FROM minute_prices JOIN venue_fees USING (venue)
WHERE fee_rate BETWEEN 0 AND 1
