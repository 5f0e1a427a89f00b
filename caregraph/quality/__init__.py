"""Data quality checks for records the graph drops, merges or misattributes, and the source errors behind them."""
