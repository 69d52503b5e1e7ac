"""Models that transform raw rows into ticks, bars and the daily price table."""
