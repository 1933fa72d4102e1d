"""Phases of a match in which the net worth advantage moves at a steady rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .timeseries import team_net_worth_advantage


def steady_phases(changes: np.ndarray) -> list[int]:
    """Where to cut ``changes`` into phases, as the end of each phase.

    The cuts minimise the squared differences from each phase's mean, plus a fixed price for each
    phase that grows with the noise of the series. The best cuts from a place on do not depend on those
    before it, so they are found from the end backwards. Equally good cuts: the fewest
    phases, then the longest earlier ones.
    """
    n = len(changes)
    noise = float(((changes - changes.mean()) ** 2).mean())
    price, equal = 2 * np.log(n) * noise, 1e-9 * (n * noise + 1)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (changes - changes.mean(), (changes - changes.mean()) ** 2))
    cost, phases, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        to = np.arange(i + 1, n + 1)
        total = squares[to] - squares[i] - (sums[to] - sums[i]) ** 2 / (to - i) + price + cost[to]
        good = to[total <= total.min() + equal]
        good = good[phases[good] == phases[good].min()]
        end[i] = good[-1]
        cost[i], phases[i] = total[end[i] - i - 1], phases[end[i]] + 1
    ends = [int(end[0])]
    while ends[-1] < n:
        ends.append(int(end[ends[-1]]))
    return ends


def _match_phases(rows: pd.DataFrame) -> pd.DataFrame:
    players = rows["radiant_players"] + rows["dire_players"]
    series = rows[players == players.max()].sort_values("minute")
    changes, minutes = np.diff(series["advantage"].to_numpy(float)), series["minute"].to_numpy()[1:]
    ends = steady_phases(changes) if len(changes) else []
    found, begin, before = [], 0, 0.0
    for phase, end in enumerate(ends):
        trend = float(changes[begin:end].mean())
        found.append((rows["match_id"].iloc[0], phase, minutes[begin], minutes[end - 1], trend, trend * before < 0))
        begin, before = end, trend
    return pd.DataFrame(found, columns=["match_id", "phase", "from_minute", "to_minute", "trend", "turn"])


def comeback_points(samples: DataFrame) -> DataFrame:
    """The phases of every match, numbered from 0, with the radiant advantage gained per minute (``trend``).

    ``turn`` marks a phase whose trend goes against the one before. Minutes in which fewer players have a
    known net worth than in the match's best minute are left out. A match is at most a few
    hundred minutes, so each is cut as a whole in one task. Matches with a single minute have no row.
    """
    minutes = team_net_worth_advantage(samples).select("match_id", "minute", "advantage", "radiant_players", "dire_players")
    return minutes.groupBy("match_id").applyInPandas(
        _match_phases, "match_id long, phase int, from_minute long, to_minute long, trend double, turn boolean"
    )
