"""DataFrame transformations on a long-format table containing all tickers."""
