"""Partition keys and sort order for time series tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Timeline:
    """The series keys, time column and tiebreak columns of a table.

    Together they should uniquely identify a row. Without keys, the whole table is one series.
    """

    keys: tuple[str, ...] = ()
    time: str = "ts"
    tiebreak: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a series."""
        return (self.time, *self.tiebreak)

    @property
    def columns(self) -> tuple[str, ...]:
        """The keys followed by the sort columns."""
        return (*self.keys, *self.order)


READINGS = Timeline(("series_id",), "ts", ("reading_id",))
OBSERVATIONS = Timeline(("city_id",), "ts", ("obs_id",))
INTERVALS = Timeline(("city_id",), "datetime_from", ("interval_id",))
PREDICTIONS = Timeline(("series_id",), "ts", ("prediction_id",))
CURRENT_READINGS = Timeline(("series_id",), "ts")
