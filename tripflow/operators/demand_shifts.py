"""Days on which a zone's daily demand changes for good, by splitting its days where their means differ most."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tripflow.operators.monitoring import daily_demand


def splits(trips: np.ndarray, least_days: int, strength: float) -> Iterator[int]:
    """Positions at which the series splits; both parts are split further, each by itself.

    A split lowers the sum of squared deviations from the mean by as much as any
    can. It counts if that decrease is ``strength`` times the deviation that
    remains, per day beyond two. Ties go to the first position.
    """
    n = len(trips)
    if n < 2 * least_days:
        return
    at = np.arange(least_days, n - least_days + 1)
    total = int(trips.sum())
    difference = np.cumsum(trips)[at - 1] * n - at * total  # whole numbers, so equal splits stay equal
    decrease = difference.astype(float) ** 2 / (at * (n - at)) / n
    best = int(decrease.argmax())
    remains = float((trips.astype(float) ** 2).sum()) - total**2 / n - decrease[best]
    if decrease[best] > 0 and decrease[best] * (n - 2) >= strength * remains:
        middle = int(at[best])
        yield from splits(trips[:middle], least_days, strength)
        yield middle
        yield from (middle + i for i in splits(trips[middle:], least_days, strength))


def _of_zone(least_days: int, strength: float) -> Callable:
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("trip_date")
        trips = days["trips"].to_numpy(np.int64)
        cuts = list(splits(trips, least_days, strength))
        means = [trips[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(trips)])]
        changed = pd.DataFrame({"change_date": days["trip_date"].to_numpy()[cuts], "mean_before": means[:-1], "mean_after": means[1:]})
        return changed.assign(pu_location_id=days["pu_location_id"].iloc[0])[["pu_location_id", "change_date", "mean_before", "mean_after"]]

    return run


def demand_change_points(fct: DataFrame, least_days: int = 28, strength: float = 25) -> DataFrame:
    """Per pickup zone: the dates from which on its mean trips per day are different, with the means around them.

    Trips are counted per day in Spark, so a task sees one number for each day of a zone.
    """
    daily = daily_demand(fct).select("pu_location_id", "trip_date", "trips")
    return daily.groupBy("pu_location_id").applyInPandas(_of_zone(least_days, strength), "pu_location_id long, change_date date, mean_before double, mean_after double")
