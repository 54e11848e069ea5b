"""Backtests and fitted models over the stored history."""
