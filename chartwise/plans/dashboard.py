"""One long table behind all time-line figures, so that a dashboard reads a single source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.text import POLISH_KEEP
from chartwise.operators import audio, eras, genres, rankings, seasonal, similarity, trends
from chartwise.plans import audio as audio_plans
from chartwise.plans import charts as chart_plans
from chartwise.plans import genres as genre_plans
from chartwise.plans import seasonal as seasonal_plans
from chartwise.plans.ingest import clean_chart, compacted_artists, compacted_tracks
from chartwise.session import materialize, table_dir
from chartwise.sources import tables
from chartwise.sources.versions import replace_table

# Per figure its series, artist, date and value, as expressions over the figure's own columns.
FIGURES = {
    "weekly_streams": ("NULL", "NULL", "week", "streams"),
    "continent_weekly_streams": ("continent", "NULL", "week", "streams"),
    "genre_share_trend": ("family", "NULL", "week", "percent"),
    "local_genre_share_trend": ("family", "NULL", "week", "percent"),
    "era_share_trend": ("era", "NULL", "week", "percent"),
    "leader_weekly_series": ("NULL", "artist", "week", "streams"),
    "pair_similarity_trend": ("NULL", "NULL", "week", "similarity"),
    "seasonal_curve": ("track_name", "artist", "day", "streams"),
}
USER_SERIES = ("mau", "mau_premium", "premium_percent")


def _points(figure: str, series: str, artist: str, date: str, value: str) -> list[str]:
    return [
        f"'{figure}' AS figure", f"CAST({series} AS STRING) AS series", f"CAST({artist} AS STRING) AS artist",
        f"CAST({date} AS DATE) AS date", f"CAST({value} AS DOUBLE) AS value",
    ]


_SOURCES = {
    "weekly_streams": chart_plans.WEEKLY_STREAMS_SQL,
    "continent_weekly_streams": chart_plans.CONTINENT_WEEKLY_STREAMS_SQL,
    "genre_share_trend": genre_plans.GENRE_SHARE_TREND_SQL,
    "local_genre_share_trend": genre_plans.LOCAL_GENRE_SHARE_TREND_SQL,
    "era_share_trend": genre_plans.ERA_SHARE_TREND_SQL,
    "leader_weekly_series": chart_plans.LEADER_WEEKLY_SERIES_SQL,
    "pair_similarity_trend": audio_plans.PAIR_SIMILARITY_TREND_SQL,
    "seasonal_curve": seasonal_plans.SEASONAL_CURVE_SQL,
}
DASHBOARD_SERIES_SQL = " UNION ALL ".join(
    [f"SELECT {', '.join(_points(name, *FIGURES[name]))} FROM ({sql})" for name, sql in _SOURCES.items()]
    + [
        f"SELECT {', '.join(_points('user_metrics', repr(s), 'NULL', 'date', s))} FROM ({chart_plans.USER_METRICS_SQL})"
        for s in USER_SERIES
    ]
)


def dashboard_series(spark: SparkSession, root: str, country: str = "pl", other: str = "us") -> DataFrame:
    """Replace the table of all points of all time-line figures: figure, series, artist, date, value.

    The landed rows become the clean chart once, and all analyses read that copy.
    ``country`` is the one whose genres and leaders are shown and whose taste is compared with ``other``.
    """
    chart, tracks, artists = (materialize(read(spark, root)) for read in (clean_chart, compacted_tracks, compacted_artists))
    own = chart.where(F.col("country") == country)
    months = materialize(seasonal.track_month_share(chart, tracks))
    profiles = audio.weighted_features(chart.where(F.col("country").isin(country, other)), tracks)
    found = {
        "weekly_streams": trends.weekly_streams(chart),
        "continent_weekly_streams": trends.continent_weekly_streams(chart, tables.countries(spark, root)),
        "genre_share_trend": genres.genre_share_trend(genres.genre_artist_weekly(chart, tracks, artists)),
        "local_genre_share_trend": genres.genre_share_trend(genres.genre_artist_weekly(own, tracks, artists), keep=POLISH_KEEP),
        "era_share_trend": eras.era_share_trend(eras.release_year_streams(chart, tracks)),
        "leader_weekly_series": rankings.leader_weekly_series(own, country, 10),
        "pair_similarity_trend": similarity.pair_similarity_trend(profiles, country, other),
        "seasonal_curve": seasonal.seasonal_curve(months, seasonal.seasonal_tracks(months)),
    }
    users = trends.user_metrics(tables.user_counts(spark, root))
    points = [df.selectExpr(*_points(name, *FIGURES[name])) for name, df in found.items()]
    points += [users.selectExpr(*_points("user_metrics", f"'{s}'", "NULL", "date", s)) for s in USER_SERIES]
    return replace_table(reduce(DataFrame.union, points), table_dir(spark, "dashboard_series"))
