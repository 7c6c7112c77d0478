SELECT DISTINCT trade_time, base, quote, venue, price, quantity FROM topic_trades
