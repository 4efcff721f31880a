"""Intraday market analytics from the trade feed: data quality, prices, bars and liquidity."""
