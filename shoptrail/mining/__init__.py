"""Exact algorithms for market basket analysis, sequential pattern mining and shopper similarity."""
