"""Days on which a merchant's daily revenue changed for good.

Spark sums each merchant's revenue per day, so what is left of a merchant is one
number per day, however many purchases it had.  Each of these series is cut
into the stretches that fit it best; every further stretch costs a penalty that
follows the series' own day-to-day noise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.operators.dimensions import distinct_keys
from campuscard.session import ship_package

SHORTEST = 7
RESULT = "merchant_id string, from_day date, to_day date, mean_revenue double, change double"


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the stretches of a series begin, the first at 0.

    They have at least ``shortest`` values and the smallest sum of squared
    distances to their means plus penalties: three times the log of the
    length times half the mean squared step from one value to the next.  Of
    equally good cuts, the fewest are taken, then the earliest.
    """
    size = len(values)
    if size < 2 * shortest:
        return [0]
    x = values - values.mean()
    penalty = 3 * np.log(size) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x ** 2)])
    near = 1e-9 * (squares[-1] + penalty)
    # Of the series from each place on: the least cost, the stretches it takes and where the second one begins.
    cost, count, following = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int), np.zeros(size + 1, dtype=int)
    cost[size] = 0
    for start in range(size - shortest, -1, -1):
        ends = np.arange(start + shortest, size + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + cost[ends]
        good = np.flatnonzero(total <= total.min() + near)
        best = good[np.argmin(count[ends[good]])]
        cost[start], count[start], following[start] = total[best], count[ends[best]] + 1, ends[best]
    cuts = [0]
    while following[cuts[-1]] < size:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def revenue_change_points(merchants: DataFrame, trades: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Stretches of steady daily revenue per listed merchant, with the change from the stretch before.

    Series run from the earliest to the latest day of any purchase; days without
    revenue count as 0, purchases without a time or amount not at all.  Idle
    merchants have one stretch.  Without any dated purchase there is no row.
    """
    ship_package(merchants.sparkSession)
    first, last = trades.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    if first is None:
        return merchants.sparkSession.createDataFrame([], RESULT)
    days = pd.date_range(first, last)
    revenue = (trades.where("ts is not null and amount is not null")
               .groupBy("merchant_id", F.datediff(F.to_date("ts"), F.lit(first)).alias("day"))
               .agg(F.sum("amount").alias("revenue")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        series, known = np.zeros(len(days)), rows.dropna()
        series[known["day"].astype(int)] = known["revenue"]
        starts = best_cuts(series, shortest)
        ends = [*starts[1:], len(days)]
        means = np.array([series[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({"merchant_id": rows["merchant_id"].iloc[0], "from_day": days[starts].date,
                             "to_day": days[np.array(ends) - 1].date, "mean_revenue": means,
                             "change": [None, *np.diff(means)]})

    return (distinct_keys(merchants, "merchant_id").join(revenue, "merchant_id", "left")
            .groupBy("merchant_id").applyInPandas(cut, RESULT))
