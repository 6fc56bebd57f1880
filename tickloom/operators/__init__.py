"""DataFrame transformations across all symbols, with no table writes or system clock access."""
