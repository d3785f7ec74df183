"""Cleaned inputs shared by the jobs of one run, and the default ranges."""

from __future__ import annotations

from whalewatch.config import Range
from whalewatch.sources.catalog import Sources as Inputs

# Every signup the app has had: the default range of the entity jobs.
ALL_SIGNUPS = Range("2014-07-01", "2018-11-30")
# Training uses signups whose 180-day value is known by the end of the
# activity data; scoring the months after.
TRAIN_RANGE = Range("2014-07-01", "2018-05-31")
SCORE_RANGE = Range("2018-06-01", "2018-11-30")

__all__ = ["ALL_SIGNUPS", "TRAIN_RANGE", "SCORE_RANGE", "Inputs"]
