"""Cutting a daily series into periods of one level each."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from farebox.workers import share_package

LEAST_DAYS = 7
# Cost of a cut, in variances of the whole series.
CUT_VARIANCES = 18.0


def best_periods(values: np.ndarray, least: int = LEAST_DAYS, cut_variances: float = CUT_VARIANCES) -> list[int]:
    """First places of the periods with the smallest total of squared deviations and costs of cuts.

    Each period has ``least`` values or more.  Of equal totals the one with the fewest
    cuts wins, then the one with the earliest.  The best way to cut the rest of the series
    after a place doesn't depend on what comes before, so it is found once, from the end.
    """
    size = len(values)
    level = np.asarray(values, float) - np.mean(values)
    sums, squares = np.append(0, np.cumsum(level)), np.append(0, np.cumsum(level**2))
    cost = cut_variances * squares[-1] / size
    # Totals that differ by less are equal but for rounding.
    rounding = 1e-9 * squares[-1]
    total, cuts, following = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.full(size + 1, size)
    total[size], cuts[size] = -cost, -1
    for start in range(size - least, -1, -1):
        ends = np.arange(start + least, size + 1)
        deviation = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        totals = deviation + cost + total[ends]
        equal = ends[totals <= totals.min() + rounding]
        end = equal[np.argmin(cuts[equal])]
        total[start], cuts[start], following[start] = totals[end - start - least], cuts[end] + 1, end
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def change_points(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Periods of each zone from ``daily`` (``pu_location_id``, ``pickup_date``, ``trips``); dates without a row have no trips.

    A zone has at most one row for each date, so it fits one task.
    """
    share_package(daily.sparkSession)
    dates = pd.date_range(first, last).date

    def periods(zone: pd.DataFrame) -> pd.DataFrame:
        trips = zone.set_index("pickup_date")["trips"].reindex(dates, fill_value=0).to_numpy()
        starts = best_periods(trips)
        ends = [*starts[1:], len(trips)]
        return pd.DataFrame({
            "pu_location_id": zone["pu_location_id"].iloc[0], "period_from": dates[starts], "period_to": dates[np.array(ends) - 1],
            "avg_trips": [trips[a:b].mean() for a, b in zip(starts, ends)],
        })

    return daily.groupBy("pu_location_id").applyInPandas(
        periods, "pu_location_id smallint, period_from date, period_to date, avg_trips double"
    )
