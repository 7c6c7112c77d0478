"""Join keys, grouping keys and column lists shared across the library."""

# A price is in quote units per base unit; a quantity is in base units.
PAIR_KEY = ("base", "quote")

# Identifies a listing: a trading pair on one venue.
LISTING_KEY = (*PAIR_KEY, "venue")

# Two venues, ordered by ID rather than by price.
VENUE_PAIR_KEY = ("low_venue", "high_venue")

# Identifies a spread: a trading pair across two venues.
SPREAD_KEY = (*PAIR_KEY, *VENUE_PAIR_KEY)

# Payload columns of a trade. Trades that match on all six are duplicates.
TRADE_COLS = ("trade_time", *LISTING_KEY, "price", "quantity")

# Payload columns of a one-minute average.
AVERAGE_COLS = ("window_start", *LISTING_KEY, "price")
