"""Read-only reports on prices, bars, sentiment and feed quality."""
