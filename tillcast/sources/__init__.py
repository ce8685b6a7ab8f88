"""Reading and writing the feed, the panel, the model bundle and published forecasts."""
