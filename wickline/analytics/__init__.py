"""Risk, trend, market, intraday and point-in-time analytics, and backtests."""
