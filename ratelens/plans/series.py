"""TV-series reports over ``series`` and ``episode``.

Series are told apart by ``series_id``; names may repeat. Per-series figures
(means, counts, lists) come from one aggregation per report, joined back to
the episodes on ``series_id``; that table has one row per series, so Spark
broadcasts it when it is small and shuffles otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.lists import list_by_keys, sorted_list, with_default
from ratelens.functions.scores import (as_date, band, consistency_score, impact_score,
                                       longevity_score, round_ratio, tenths)
from ratelens.operators.audits import audit_table, union_all
from ratelens.operators.group_lists import sorted_with_texts
from ratelens.operators.ranking import rank_by_value, top_k_per_group
from ratelens.sources.sinks import write_csv_report
from ratelens.sources.tables import read_table

DEFAULT_AS_OF = _dt.date(2025, 6, 1)
LONGEVITY_RECENT_AFTER = _dt.date(2015, 1, 1)
CONSISTENCY_RECENT_AFTER = _dt.date(2015, 6, 1)

# Impact bands on the rounded score: at least 45 High Impact, at least 40 Moderate.
IMPACT_BANDS = [(45, "High Impact"), (40, "Moderate")]
# Longevity bands: at least 30 Long-Lasting, at least 25 Moderate.
LONGEVITY_BANDS = [(30, "Long-Lasting"), (25, "Moderate")]
# Consistency bands: at most 5 Consistent, at most 15 Variable.
CONSISTENCY_BANDS = [(5, "Consistent"), (15, "Variable")]
# Genres the series table allows.
SERIES_GENRES = ["Drama", "Comedy", "Sci-Fi", "Mystery", "Fantasy", "Action"]

LONGEVITY_COLUMNS = ["series_name", "episode_title", "rating", "longevity_score", "episode_label",
                     "episode_count", "recent_genres", "total_seasons"]


def _episodes_of_series(series: DataFrame, episode: DataFrame) -> DataFrame:
    return episode.join(series.select("series_id", "series_name", "genre"), "series_id")


def _rating_stats() -> list[Column]:
    """Sum of non-null ratings in tenths and their count, for exact means."""
    return [F.sum(F.when(F.col("rating").isNotNull(), tenths("rating"))).alias("_sum10"),
            F.count("rating").alias("_n")]


def episode_impact_df(series: DataFrame, episode: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF,
                      k: int = 3) -> DataFrame:
    """Top ``k`` episodes per series by impact score with band, the series'
    High Impact titles (by score descending, then title; null if none) and
    its mean rating to 2 places."""
    e = _episodes_of_series(series, episode).withColumn(
        "impact_score", impact_score("rating", "air_date", as_date(as_of)))
    e = e.withColumn("episode_category", band(F.col("impact_score"), IMPACT_BANDS, "Low"))
    high = F.col("episode_category") == F.lit("High Impact")
    per_series = e.groupBy("series_id").agg(
        list_by_keys("episode_title", [-F.col("impact_score")], when=high).alias("high_rated_episodes"),
        *_rating_stats())
    per_series = per_series.select(
        "series_id", "high_rated_episodes",
        round_ratio(F.col("_sum10"), F.col("_n") * 10).alias("avg_series_rating"))
    top = top_k_per_group(e, ["series_id"], [F.col("impact_score").desc()], k, "rank")
    return (top.join(per_series, "series_id")
            .select("series_name", "episode_title", "impact_score", "episode_category",
                    F.col("rank").cast("int").alias("rank"), "high_rated_episodes", "avg_series_rating")
            .orderBy("series_name", "rank"))


def _longevity_rows(series: DataFrame, episode: DataFrame) -> DataFrame:
    e = _episodes_of_series(series, episode).withColumn(
        "longevity_score", longevity_score("rating", "season_number"))
    return e.withColumn("episode_label", band(F.col("longevity_score"), LONGEVITY_BANDS, "Short-Lived"))


def episode_longevity_df(series: DataFrame, episode: DataFrame,
                         recent_after: str | _dt.date = LONGEVITY_RECENT_AFTER,
                         genre_scope: str = "series") -> DataFrame:
    """Longevity score and label per episode with the series' episode count,
    highest season and recent genre. ``genre_scope='series'``: the series'
    own genre if it aired after ``recent_after``, else 'No Episodes'.
    ``genre_scope='all'``: the distinct genres of every series that aired
    after ``recent_after``, the same on every row ('None' if none)."""
    e = _longevity_rows(series, episode)
    recent = F.col("air_date") > as_date(recent_after)
    per_series = e.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("episode_count"),
        F.max("season_number").alias("total_seasons"),
        F.max(recent).alias("_recent"))
    if genre_scope == "series":
        genres = F.when(F.col("_recent"), F.col("genre")).otherwise(F.lit("No Episodes"))
    elif genre_scope == "all":
        all_genres = e.where(recent).agg(sorted_list("genre", distinct=True).alias("g"))
        genres = F.coalesce(all_genres.scalar(), F.lit("None"))
    else:
        raise ValueError(f"genre_scope must be 'series' or 'all', not {genre_scope!r}")
    return (e.join(per_series, "series_id")
            .withColumn("recent_genres", genres)
            .select(*LONGEVITY_COLUMNS)
            .orderBy(F.col("series_name"), F.col("longevity_score").desc()))


def episode_consistency_df(series: DataFrame, episode: DataFrame,
                           recent_after: str | _dt.date = CONSISTENCY_RECENT_AFTER,
                           inclusive: bool = False, default: str = "None") -> DataFrame:
    """Distance of each rating from its series mean, banded, with the rank of
    the rating within (series, season), the titles aired after
    ``recent_after`` (on or after with ``inclusive``) and the top rating."""
    e = _episodes_of_series(series, episode)
    cut = as_date(recent_after)
    recent = F.col("air_date") >= cut if inclusive else F.col("air_date") > cut
    per_series = e.groupBy("series_id").agg(*_rating_stats(), F.max("rating").alias("max_series_rating"))
    titles = e.groupBy("series_id").agg(
        with_default(sorted_list("episode_title", when=recent), default).alias("recent_episodes"))
    scored = e.join(per_series, "series_id").withColumn(
        "consistency_score", consistency_score("rating", F.col("_sum10"), F.col("_n")))
    scored = scored.withColumn("consistency_category",
                               band(F.col("consistency_score"), CONSISTENCY_BANDS, "Highly Variable",
                                    inclusive_upper=True))
    ranked = rank_by_value(scored, ["series_id", "season_number"], "rating", "season_rank",
                           descending=True, nulls_first=True, small_domain=True)
    rows = ranked.select("series_id", "series_name", "episode_title", "consistency_score", "consistency_category",
                         "season_rank", "max_series_rating")
    return sorted_with_texts(rows, ["series_name", "consistency_score"], titles, "series_id", "recent_episodes").select(
        "series_name", "episode_title", "consistency_score", "consistency_category", "season_rank",
        "recent_episodes", "max_series_rating")


def episode_scores_df(episode: DataFrame, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Impact, longevity and consistency scores of every episode, whether or
    not its series exists; the consistency mean is over the episodes sharing
    its series_id."""
    stats = episode.groupBy("series_id").agg(*_rating_stats())
    return (episode.join(stats, "series_id", "left").select(
        "episode_id",
        impact_score("rating", "air_date", as_date(as_of)).alias("impact_score"),
        longevity_score("rating", "season_number").alias("longevity_score"),
        consistency_score("rating", F.col("_sum10"), F.coalesce(F.col("_n"), F.lit(0)))
        .alias("consistency_score")))


def series_constraint_audit_df(series: DataFrame, episode: DataFrame) -> DataFrame:
    """Violations of the series and episode table definitions."""
    s = audit_table(
        series, "series_id", [F.lit("series").alias("tbl"), F.col("series_id").alias("id")],
        not_null=["series_id", "series_name", "genre", "release_year"],
        checks={"genre": F.col("genre").isin(SERIES_GENRES),
                "release_year": F.col("release_year") >= 1990},
        widths={"series_name": 100, "genre": 50})
    e = audit_table(
        episode, "episode_id", [F.lit("episode").alias("tbl"), F.col("episode_id").alias("id")],
        not_null=["episode_id", "series_id", "season_number", "episode_number", "episode_title", "air_date"],
        checks={"season_number": F.col("season_number") >= 1,
                "episode_number": F.col("episode_number") >= 1,
                "rating": F.col("rating").between(0, 10)},
        widths={"episode_title": 100},
        foreign_keys=[("series_id", series, "series_id")])
    return union_all([s, e])


# ---------------------------------------------------------------- jobs over a data folder

def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "series"), read_table(spark, data_dir, "episode")


def episode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three episodes per series by impact score, as of 2025-06-01."""
    return episode_impact_df(*_tables(spark, data_dir))


def episode_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longevity report with each series' own recent genre."""
    return episode_longevity_df(*_tables(spark, data_dir))


def episode_longevity_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longevity report listing the recent genres across all series."""
    return episode_longevity_df(*_tables(spark, data_dir), genre_scope="all")


def episode_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency report, recent meaning strictly after 2015-06-01."""
    return episode_consistency_df(*_tables(spark, data_dir))


def episode_consistency_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency report counting the cut-off day as recent, 'No episodes'
    when a series has none."""
    return episode_consistency_df(*_tables(spark, data_dir), inclusive=True, default="No episodes")


def episode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three scores of every episode."""
    return episode_scores_df(read_table(spark, data_dir, "episode"))


def series_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and episode rows breaking their table definitions."""
    return series_constraint_audit_df(*_tables(spark, data_dir))


def longevity_report_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the longevity report as CSV, in part files with a header each
    (decimals keep two places), and return the report. Without ``out_path`` they go to
    a fresh folder under the session's work folder."""
    from ratelens.session import new_work_dir
    report = episode_longevity(spark, data_dir)
    write_csv_report(report, out_path or new_work_dir(spark, "longevity_report_csv"))
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Scores are carried as integers in hundredths (q) and rounded half away from
# zero with integer arithmetic, so the statements are exact.

EPISODE_IMPACT_SQL = """
WITH e AS (
  SELECT e.series_id, s.series_name, e.episode_title, e.rating,
         60 * CAST(coalesce(e.rating, 0) * 10 AS BIGINT)
         + 10 * ((2025 * 12 + 6) - (year(e.air_date) * 12 + month(e.air_date))) AS num
  FROM episode e JOIN series s ON s.series_id = e.series_id),
sc AS (SELECT *, sign(num) * ((2 * abs(num) * 100 + 120) // 240) AS q FROM e),
ps AS (SELECT series_id,
              string_agg(CASE WHEN q >= 4500 THEN episode_title END, ', '
                         ORDER BY q DESC, episode_title) AS high_rated_episodes,
              sum(CAST(rating * 10 AS BIGINT)) AS s10, count(rating) AS n
       FROM sc GROUP BY series_id),
rk AS (SELECT *, rank() OVER (PARTITION BY series_id ORDER BY q DESC) AS rnk FROM sc)
SELECT rk.series_name, rk.episode_title, rk.q / 100.0 AS impact_score,
       CASE WHEN q >= 4500 THEN 'High Impact' WHEN q >= 4000 THEN 'Moderate' ELSE 'Low' END AS episode_category,
       rk.rnk AS rank, ps.high_rated_episodes,
       CASE WHEN n > 0 THEN sign(s10) * ((20 * abs(s10) + n) // (2 * n)) / 100.0 END AS avg_series_rating
FROM rk JOIN ps ON ps.series_id = rk.series_id WHERE rk.rnk <= 3
"""

_LONGEVITY_SQL = """
WITH e AS (SELECT e.*, s.series_name, s.genre,
                  3 * CAST(coalesce(e.rating, 0) * 10 AS BIGINT) + 20 * e.season_number AS l10
           FROM episode e JOIN series s ON s.series_id = e.series_id),
ps AS (SELECT series_id, count(*) AS episode_count, max(season_number) AS total_seasons,
              bool_or(air_date > DATE '2015-01-01') AS recent FROM e GROUP BY series_id)
SELECT series_name, episode_title, rating, l10 / 10.0 AS longevity_score,
       CASE WHEN l10 >= 300 THEN 'Long-Lasting' WHEN l10 >= 250 THEN 'Moderate' ELSE 'Short-Lived' END
         AS episode_label,
       episode_count, {genres} AS recent_genres, total_seasons
FROM e JOIN ps ON ps.series_id = e.series_id
"""

EPISODE_LONGEVITY_SQL = _LONGEVITY_SQL.format(
    genres="CASE WHEN recent THEN genre ELSE 'No Episodes' END")
EPISODE_LONGEVITY_ALL_GENRES_SQL = _LONGEVITY_SQL.format(
    genres="(SELECT coalesce(string_agg(DISTINCT s2.genre, ', ' ORDER BY s2.genre), 'None') "
           "FROM episode e2 JOIN series s2 ON s2.series_id = e2.series_id "
           "WHERE e2.air_date > DATE '2015-01-01')")
LONGEVITY_REPORT_CSV_SQL = EPISODE_LONGEVITY_SQL

_CONSISTENCY_SQL = """
WITH e AS (SELECT e.*, s.series_name FROM episode e JOIN series s ON s.series_id = e.series_id),
ps AS (SELECT series_id, sum(CAST(rating * 10 AS BIGINT)) AS s10, count(rating) AS n,
              max(rating) AS max_series_rating,
              coalesce(string_agg(CASE WHEN air_date {op} DATE '2015-06-01' THEN episode_title END, ', '
                                  ORDER BY episode_title), '{default}') AS recent_episodes
       FROM e GROUP BY series_id),
x AS (SELECT e.*, ps.s10, ps.n, ps.max_series_rating, ps.recent_episodes,
             CAST(coalesce(e.rating, 0) * 10 AS BIGINT) AS r10
      FROM e JOIN ps ON ps.series_id = e.series_id),
y AS (SELECT *, CASE WHEN n > 0 THEN abs(r10 * n - s10) ELSE abs(r10) END AS num,
             CASE WHEN n > 0 THEN n ELSE 1 END AS den FROM x),
z AS (SELECT *, (2 * num * 100 + den) // (2 * den) AS q FROM y)
SELECT series_name, episode_title, q / 100.0 AS consistency_score,
       CASE WHEN q <= 500 THEN 'Consistent' WHEN q <= 1500 THEN 'Variable' ELSE 'Highly Variable' END
         AS consistency_category,
       rank() OVER (PARTITION BY series_id, season_number ORDER BY rating DESC NULLS FIRST) AS season_rank,
       recent_episodes, max_series_rating
FROM z
"""

EPISODE_CONSISTENCY_SQL = _CONSISTENCY_SQL.format(op=">", default="None")
EPISODE_CONSISTENCY_INCLUSIVE_SQL = _CONSISTENCY_SQL.format(op=">=", default="No episodes")

EPISODE_SCORES_SQL = """
WITH st AS (SELECT series_id, sum(CAST(rating * 10 AS BIGINT)) AS s10, count(rating) AS n
            FROM episode GROUP BY series_id),
x AS (SELECT e.episode_id, e.season_number, CAST(coalesce(e.rating, 0) * 10 AS BIGINT) AS r10,
             (2025 * 12 + 6) - (year(e.air_date) * 12 + month(e.air_date)) AS months,
             coalesce(st.s10, 0) AS s10, coalesce(st.n, 0) AS n
      FROM episode e LEFT JOIN st ON st.series_id = e.series_id),
y AS (SELECT *, 60 * r10 + 10 * months AS inum,
             CASE WHEN n > 0 THEN abs(r10 * n - s10) ELSE abs(r10) END AS cnum,
             CASE WHEN n > 0 THEN n ELSE 1 END AS cden FROM x)
SELECT episode_id,
       sign(inum) * ((2 * abs(inum) * 100 + 120) // 240) / 100.0 AS impact_score,
       (3 * r10 + 20 * season_number) / 10.0 AS longevity_score,
       ((2 * cnum * 100 + cden) // (2 * cden)) / 100.0 AS consistency_score
FROM y
"""

SERIES_CONSTRAINT_AUDIT_SQL = """
SELECT 'series' AS tbl, series_id AS id, 'primary_key' AS rule FROM series
 WHERE series_id IS NULL OR series_id IN (SELECT series_id FROM series GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'series', series_id, 'not_null:series_id' FROM series WHERE series_id IS NULL
UNION ALL SELECT 'series', series_id, 'not_null:series_name' FROM series WHERE series_name IS NULL
UNION ALL SELECT 'series', series_id, 'not_null:genre' FROM series WHERE genre IS NULL
UNION ALL SELECT 'series', series_id, 'not_null:release_year' FROM series WHERE release_year IS NULL
UNION ALL SELECT 'series', series_id, 'check:genre' FROM series
 WHERE genre NOT IN ('Drama', 'Comedy', 'Sci-Fi', 'Mystery', 'Fantasy', 'Action')
UNION ALL SELECT 'series', series_id, 'check:release_year' FROM series WHERE release_year < 1990
UNION ALL SELECT 'series', series_id, 'width:series_name' FROM series WHERE length(series_name) > 100
UNION ALL SELECT 'series', series_id, 'width:genre' FROM series WHERE length(genre) > 50
UNION ALL SELECT 'episode', episode_id, 'primary_key' FROM episode
 WHERE episode_id IS NULL OR episode_id IN (SELECT episode_id FROM episode GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'episode', episode_id, 'not_null:episode_id' FROM episode WHERE episode_id IS NULL
UNION ALL SELECT 'episode', episode_id, 'not_null:series_id' FROM episode WHERE series_id IS NULL
UNION ALL SELECT 'episode', episode_id, 'not_null:season_number' FROM episode WHERE season_number IS NULL
UNION ALL SELECT 'episode', episode_id, 'not_null:episode_number' FROM episode WHERE episode_number IS NULL
UNION ALL SELECT 'episode', episode_id, 'not_null:episode_title' FROM episode WHERE episode_title IS NULL
UNION ALL SELECT 'episode', episode_id, 'not_null:air_date' FROM episode WHERE air_date IS NULL
UNION ALL SELECT 'episode', episode_id, 'check:season_number' FROM episode WHERE season_number < 1
UNION ALL SELECT 'episode', episode_id, 'check:episode_number' FROM episode WHERE episode_number < 1
UNION ALL SELECT 'episode', episode_id, 'check:rating' FROM episode WHERE rating < 0 OR rating > 10
UNION ALL SELECT 'episode', episode_id, 'foreign_key:series_id' FROM episode
 WHERE series_id IS NOT NULL AND series_id NOT IN (SELECT series_id FROM series WHERE series_id IS NOT NULL)
UNION ALL SELECT 'episode', episode_id, 'width:episode_title' FROM episode WHERE length(episode_title) > 100
"""
