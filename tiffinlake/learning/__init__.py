"""Predictive models trained on the star schema.

Each model trains on data before its `as_of` date and predicts from that date onward. Actual
outcomes are returned alongside predictions where available, so every run is also a backtest.
"""

from datetime import date

DEFAULT_AS_OF = date(2026, 3, 1)
