"""Models fitted to the candle history: forecasts, segments, factors, regimes and anomalies."""
