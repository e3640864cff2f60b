"""Structured Streaming jobs over the intraday export and review deliveries."""
