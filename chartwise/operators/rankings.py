"""Artist and title rankings: streams, number ones, weekly leaders, points, payouts.

Artists are identified by their display text exactly as charted. Every cut
breaks ties by its text keys in ascending binary order, so results never
depend on partitioning.

Skew: one artist may hold a large share of all chart rows. Every per-artist
total here is an aggregate that combines on the map side before its shuffle,
so the hot artist arrives at its reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.common import percent, ratio, share_of, top_n, with_continent

CHART_SIZE = 200


def artist_streams(chart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Streams per artist (and ``by`` columns) over all rows; NULLs add nothing."""
    return chart.groupBy("artist", *by).agg(F.sum("streams").alias("streams"))


def artist_country_streams(chart: DataFrame) -> DataFrame:
    return artist_streams(chart, by=("country",)).select("artist", "country", "streams")


def _by_streams() -> list:
    return [F.col("streams").desc_nulls_last(), F.col("artist").asc()]


def top_artists(chart: DataFrame, n: int = 20, country: str | None = None) -> DataFrame:
    """The ``n`` most-streamed artists, over all countries or one."""
    rows = chart if country is None else chart.where(F.col("country") == country)
    return top_n(artist_streams(rows), n, _by_streams()).select("rank", "artist", "streams")


def top_artists_by_continent(chart: DataFrame, countries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-streamed artists of each continent.

    The broadcast country lookup tags each chart row with its continent where
    it is read, so one aggregate (combined on the map side) gives the
    continent totals and the top-k cut follows.
    """
    per_continent = (
        with_continent(chart.select("country", "artist", "streams"), countries, how="inner")
        .where(F.col("continent").isNotNull())
        .groupBy("continent", "artist")
        .agg(F.sum("streams").alias("streams"))
    )
    return top_n(per_continent, n, _by_streams(), by=("continent",)).select(
        "continent", "rank", "artist", "streams"
    )


def global_local_overlap(chart: DataFrame, country: str = "pl", n: int = 20) -> DataFrame:
    """Artists in both the global top ``n`` and the top ``n`` of ``country``."""
    g = top_artists(chart, n).select(
        "artist", F.col("rank").alias("global_rank"), F.col("streams").alias("global_streams")
    )
    local = top_artists(chart, n, country).select(
        "artist", F.col("rank").alias("local_rank"), F.col("streams").alias("local_streams")
    )
    return g.join(local, "artist", "inner").select(
        "artist", "global_rank", "global_streams", "local_rank", "local_streams"
    )


def number_ones(chart: DataFrame) -> DataFrame:
    return chart.where(F.col("position") == 1)


def number_one_reach(chart: DataFrame) -> DataFrame:
    """Each number-one row with the count of countries the same artist tops that week.

    The window groups one week's number ones of one artist: at most one row
    per country, so no group can grow with the data.
    """
    w = Window.partitionBy("week", "artist")
    return number_ones(chart).select(
        "week", "country", "artist", F.count(F.lit(1)).over(w).cast("int").alias("reach")
    )


def _weekly_reach(chart: DataFrame) -> DataFrame:
    return number_ones(chart).groupBy("artist", "week").agg(F.count(F.lit(1)).alias("r"))


def number_one_score(chart: DataFrame, n: int = 20) -> DataFrame:
    """Artists ranked by summed reach over all number-one rows, divided by their count N.

    An artist topping r countries in one week adds r rows of reach r, so r*r/N.
    """
    per_artist = _weekly_reach(chart).groupBy("artist").agg(
        F.sum("r").alias("number_ones"), F.sum(F.col("r") * F.col("r")).alias("_sq")
    )
    # N, the count of all number-one rows, as a scalar subquery.
    n_all = number_ones(chart).agg(F.count(F.lit(1))).scalar()
    scored = per_artist.select(
        "artist",
        "number_ones",
        ratio(F.col("_sq"), n_all).alias("score"),
        ratio(F.col("number_ones"), n_all).alias("share"),
    )
    order = [F.col("score").desc_nulls_last(), F.col("artist").asc()]
    return top_n(scored, n, order).select("rank", "artist", "number_ones", "score", "share")


def top_number_ones_by_continent(chart: DataFrame, countries: DataFrame, n: int = 10) -> DataFrame:
    """Per continent, artists by number-one score with reach and N counted globally."""
    reach = number_one_reach(chart)
    n_all = number_ones(chart).agg(F.count(F.lit(1))).scalar()
    per = (
        with_continent(reach, countries, how="inner")
        .where(F.col("continent").isNotNull())
        .groupBy("continent", "artist")
        .agg(F.count(F.lit(1)).alias("number_ones"), F.sum("reach").alias("_reach"))
        .select("continent", "artist", "number_ones", ratio(F.col("_reach"), n_all).alias("score"))
    )
    order = [F.col("score").desc_nulls_last(), F.col("artist").asc()]
    return top_n(per, n, order, by=("continent",)).select(
        "continent", "rank", "artist", "number_ones", "score"
    )


def number_one_share(chart: DataFrame, country: str = "pl", n: int = 20) -> DataFrame:
    """Weeks at number one per artist in ``country``, as a percent of all its number ones."""
    ones = number_ones(chart).where(F.col("country") == country)
    per = ones.groupBy("artist").agg(F.count(F.lit(1)).alias("weeks"))
    n_all = ones.agg(F.count(F.lit(1))).scalar()
    shares = per.select("artist", "weeks", percent(F.col("weeks"), n_all).alias("percent"))
    order = [F.col("weeks").desc(), F.col("artist").asc()]
    return top_n(shares, n, order).select("rank", "artist", "weeks", "percent")


def artist_weekly_share(chart: DataFrame, country: str = "pl") -> DataFrame:
    """Each artist's percent of ``country``'s chart streams, week by week.

    The percent window spans one week of one country: at most a chart's worth
    of artists.
    """
    per = (
        chart.where(F.col("country") == country)
        .groupBy("week", "artist")
        .agg(F.sum("streams").alias("streams"))
    )
    return share_of(per, "streams", ["week"]).select("week", "artist", "streams", "percent")


def weekly_leaders(shares: DataFrame) -> DataFrame:
    """Weeks led per artist: the artists whose streams equal the week's maximum (ties all lead)."""
    w = Window.partitionBy("week")
    led = shares.withColumn("_max", F.max("streams").over(w)).where(F.col("streams") == F.col("_max"))
    return led.groupBy("artist").agg(F.count(F.lit(1)).alias("weeks_led"))


def leader_history(chart: DataFrame, country: str = "pl", n: int = 20) -> DataFrame:
    """The ``n`` artists who led ``country``'s chart most often, with their total streams there."""
    leaders = weekly_leaders(artist_weekly_share(chart, country))
    top = top_n(leaders, n, [F.col("weeks_led").desc(), F.col("artist").asc()])
    totals = artist_streams(chart.where(F.col("country") == country))
    return top.join(totals, "artist", "left").select("rank", "artist", "weeks_led", "streams")


def leader_weekly_series(chart: DataFrame, country: str = "pl", n: int = 10) -> DataFrame:
    """Weekly streams and share in ``country`` of its ``n`` most frequent leaders."""
    shares = artist_weekly_share(chart, country)
    leaders = top_n(weekly_leaders(shares), n, [F.col("weeks_led").desc(), F.col("artist").asc()])
    return shares.join(leaders.select("artist"), "artist", "left_semi").select(
        "week", "artist", "streams", "percent"
    )


def chart_points(chart: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Points per country, year, artist and title: position 1 earns ``size``, the last 1."""
    return chart.groupBy(
        "country", F.year("week").alias("year"), "artist", "track_name"
    ).agg(F.sum(F.lit(size + 1) - F.col("position")).cast("bigint").alias("points"))


def top_artists_by_points(points: DataFrame, n: int = 20, country: str | None = None) -> DataFrame:
    """Yearly league table of artists by chart points, over all countries or one."""
    rows = points if country is None else points.where(F.col("country") == country)
    per = rows.groupBy("year", "artist").agg(F.sum("points").alias("points"))
    order = [F.col("points").desc(), F.col("artist").asc()]
    return top_n(per, n, order, by=("year",)).select("year", "rank", "artist", "points")


def all_time_top_tracks(points: DataFrame, n: int = 20, countries: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` titles with most points over all years, globally or for chosen countries."""
    rows = points if not countries else points.where(F.col("country").isin(list(countries)))
    per = rows.groupBy("artist", "track_name").agg(F.sum("points").alias("points"))
    order = [F.col("points").desc(), F.col("artist").asc(), F.col("track_name").asc()]
    return top_n(per, n, order).select("rank", "artist", "track_name", "points")


# Payout per stream in dollars and the publisher's part of it.
STREAM_RATE = Decimal("0.00437")
PUBLISHER_CUT = Decimal("0.70")


def artist_royalties(
    chart: DataFrame, rate: Decimal = STREAM_RATE, publisher_cut: Decimal = PUBLISHER_CUT
) -> DataFrame:
    """Estimated payout per artist in exact decimals: gross, publisher and artist parts."""
    streams = artist_streams(chart)
    gross = (F.col("streams").cast("decimal(38,0)") * F.lit(rate)).cast("decimal(38,5)")
    return streams.select(
        "artist",
        "streams",
        gross.alias("gross"),
        (gross * F.lit(publisher_cut)).cast("decimal(38,6)").alias("publisher"),
        (gross * F.lit(Decimal(1) - publisher_cut)).cast("decimal(38,6)").alias("artist_share"),
    )
