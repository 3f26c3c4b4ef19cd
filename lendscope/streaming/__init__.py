"""Structured Streaming versions of the early-warning path and the portfolio counts."""
