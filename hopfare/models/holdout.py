"""Time-based train/test split, so that models are evaluated on days excluded from training."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.times import start_of_day, utc_day

HOLDOUT_DAYS = 14


class Holdout(NamedTuple):
    """A log's first UTC date, and the inclusive start and end dates of its holdout period."""

    log_start: date
    start: date
    end: date

    @classmethod
    def of(cls, df: DataFrame, time_col: str, days: int = HOLDOUT_DAYS) -> "Holdout":
        """Hold out the last ``days`` days, ending on the date of the latest row."""
        min_date, max_date = df.agg(
            F.min(utc_day(time_col)), F.max(utc_day(time_col))
        ).first()
        if max_date is None:
            min_date = max_date = date(1970, 1, 1)
        return cls(min_date, max_date - timedelta(days - 1), max_date)

    def contains(self, time_col: str) -> Column:
        return F.col(time_col) >= start_of_day(self.start)
