"""Claims, costs and insurance. Monetary amounts are aggregated as integer cents."""
