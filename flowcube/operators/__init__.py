"""Reusable DataFrame operators: ordinals, cleaning, quantiles, OLAP, windows, models."""
