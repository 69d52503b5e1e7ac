"""Analytical queries over ticks, bars and daily closes."""
