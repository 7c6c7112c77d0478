"""Analytics on trades, minute prices and gaps, as DataFrame transformations with no persistent writes.

By convention, ``trades`` holds validated trades (`operators.trades.filter_usable_trades`), ``prices``
their minute prices (`operators.prices.compute_minute_prices`), ``gaps`` the cross-venue price gaps
(`operators.spreads.compute_venue_gaps`) and ``archive`` unvalidated trades.
"""
