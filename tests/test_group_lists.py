"""Sorted reports with long texts: right rows in order, and texts that are not shuffled once per row."""

from __future__ import annotations

import pytest
from ratelens.plans import series


def shuffled_width(df, capsys, column: str) -> int:
    """How many sorts carry ``column`` beside single rows."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    return sum(column in part for part in plan.split("\n\n") if "Exchange" in part.split("\n")[0] and "rangepartitioning" in part)


@pytest.mark.parametrize("inclusive", [False, True])
def test_consistency_sorts_without_titles(spark, capsys, inclusive):
    shows = spark.createDataFrame([(1, "Same", "Drama"), (2, "Same", "Drama")], "series_id int, series_name string, genre string")
    episodes = spark.range(40).selectExpr(
        "int(id) episode_id", "int(id % 2 + 1) series_id", "1 season_number", "int(id) episode_number",
        "concat('e', id) episode_title", "if(id < 4, date'2015-06-01', date'2010-01-01') air_date", "cast(id % 10 as decimal(3,1)) rating")
    found = series.episode_consistency_df(shows, episodes, inclusive=inclusive)
    assert shuffled_width(found, capsys, "recent_episodes") == 0
    rows = found.collect()
    assert [r.consistency_score for r in rows] == sorted(r.consistency_score for r in rows) and len(rows) == 40
    for r in rows:
        odd = int(r.episode_title[1:]) % 2
        assert r.recent_episodes == (("e1, e3" if odd else "e0, e2") if inclusive else "None")
