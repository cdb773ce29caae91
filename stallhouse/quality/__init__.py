"""Data quality: summary counts for each layer and the row-level findings behind them."""
