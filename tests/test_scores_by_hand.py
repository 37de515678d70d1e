"""Report scores recomputed in plain Python with exact fractions, straight
from their definitions, on the sf0.01 rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd

from ratelens.plans import series


def _round2(x: Fraction) -> Decimal:
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _fr(v) -> Fraction:
    return Fraction(0) if v is None or pd.isna(v) else Fraction(str(v))


def test_episode_scores_by_hand(spark, sf001):
    ep = pd.read_parquet(os.path.join(sf001, "episode.parquet"))
    as_of = dt.date(2025, 6, 1)
    sums = {}
    for r in ep.itertuples():
        if not pd.isna(r.rating):
            s, n = sums.get(r.series_id, (Fraction(0), 0))
            sums[r.series_id] = (s + _fr(r.rating), n + 1)
    want = {}
    for r in ep.itertuples():
        months = (as_of.year * 12 + as_of.month) - (r.air_date.year * 12 + r.air_date.month)
        s, n = sums.get(r.series_id, (Fraction(0), 0))
        mean = s / n if n else Fraction(0)
        want[r.episode_id] = (_round2(5 * _fr(r.rating) + Fraction(months, 12)),
                              _round2(3 * _fr(r.rating) + 2 * r.season_number),
                              _round2(10 * abs(_fr(r.rating) - mean)))
    got = {r.episode_id: (r.impact_score, r.longevity_score, r.consistency_score)
           for r in series.episode_scores(spark, sf001).collect()}
    assert got == want
