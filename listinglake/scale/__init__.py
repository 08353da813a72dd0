"""Skew-resistant joins, running totals and quantiles."""
