"""Structured Streaming jobs: ADS-B cleaning, ground visits and radar turnarounds kept current
as messages and returns arrive, late rows included."""
