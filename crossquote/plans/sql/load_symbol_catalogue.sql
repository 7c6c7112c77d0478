SELECT venue, symbol, base, quote, line_no FROM listed_symbols
