"""DataFrame-to-DataFrame coding operators, one module per domain."""
