"""From landed rows to clean tables: charts, tracks and artists.

Chart files land as text rows tagged with ``file_name`` and ``landed_at``. A
file may land twice identically, be re-delivered later with revised numbers,
or land as an HTML error page. The clean chart keeps, for each file, only the
rows of its latest delivery, once each, then validates and types them.

Shuffle plan of the clean chart: each file's latest landing time is a
one-row-per-file aggregate joined back (broadcast by AQE when small); one
exchange by the chart key then keeps one row per key, after every map task has
cut its own rows to one per key, so a file delivered many times never crowds
one task. Where rejected rows are wanted as well, exact copies collapse in an
aggregate first and rejected rows are keyed by file and line. No exchange can
form a hot group however artists are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.functions.dates import period_week
from chartwise.sources import schemas

# Reasons a landed row is quarantined, in the order they are tested.
REJECT_NOT_COUNTRY = "not_country"
REJECT_BAD_POSITION = "bad_position"
REJECT_BLANK_NAME = "blank_name"
REJECT_DUPLICATE_POSITION = "duplicate_position"

_DIGITS = r"^[0-9]+\z"

_CHART_SQL = (
    "country", "week", "position_int AS position", "artist", "track_name", "track_id", "streams_int AS streams"
)


def latest_deliveries(
    raw: DataFrame,
    countries: Sequence[str] | None = None,
    weeks: tuple[str | None, str | None] | None = None,
) -> DataFrame:
    """Rows of each file's latest delivery (greatest ``landed_at``), each distinct row once.

    Exact copies are removed first by an aggregate, which collapses them on the
    map side before any shuffle. The latest landing time per file is a second,
    tiny aggregate (one row per file, reading two columns) joined back on
    (file, time): AQE broadcasts it when its measured size is small and falls
    back to a sort-merge join otherwise.

    ``countries`` and ``weeks`` (inclusive ISO dates, either end open) keep
    only rows of those countries and weeks. They filter the rows, not the
    files, so every delivery still counts when finding a file's latest one;
    the filters reach the Parquet scan and skip row groups of other countries
    and weeks.
    """
    return _of_latest_delivery(_selected(raw, countries, weeks).dropDuplicates(), raw)


def _selected(
    raw: DataFrame, countries: Sequence[str] | None, weeks: tuple[str | None, str | None] | None
) -> DataFrame:
    rows = raw
    if countries is not None:
        rows = rows.where(F.col("country").isin(list(countries)))
    if weeks is not None:
        start, end = weeks
        # ISO dates compare as text; rows with other date text are rejected anyway.
        if start is not None:
            rows = rows.where(F.col("date") >= F.lit(start))
        if end is not None:
            rows = rows.where(F.col("date") <= F.lit(end))
    return rows


def _of_latest_delivery(rows: DataFrame, raw: DataFrame) -> DataFrame:
    latest = raw.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return rows.join(latest, ["file_name", "landed_at"], "left_semi")


# The chart columns of a landed row, as SQL over the landed-row columns.
_POSITION_INT_SQL = "CASE WHEN position RLIKE '^[0-9]+\\\\z' THEN try_cast(position AS INT) END"
_WEEK_SQL = "CASE WHEN date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\\\z' THEN try_to_date(date, 'yyyy-MM-dd') END"
_STREAMS_INT_SQL = "CASE WHEN streams RLIKE '^[0-9]+\\\\z' THEN try_cast(streams AS BIGINT) END"
_REASON_SQL = (
    f"CASE WHEN country IS NULL OR length(country) <> 2 THEN '{REJECT_NOT_COUNTRY}' "
    f"WHEN ({_POSITION_INT_SQL}) IS NULL OR ({_WEEK_SQL}) IS NULL THEN '{REJECT_BAD_POSITION}' "
    f"WHEN coalesce(track_name, '') = '' OR coalesce(artist, '') = '' THEN '{REJECT_BLANK_NAME}' END"
)
# Among valid rows of one chart key: later delivery, most streams, then smallest texts.
_KEY_ORDER_SQL = (
    "landed_at DESC, streams_int DESC NULLS LAST, track_id ASC NULLS LAST, track_name ASC, artist ASC, "
    "url ASC NULLS LAST, position ASC, file_name ASC"
)


def reject_reason() -> Column:
    """Why a landed row can't be in the chart on its own account; NULL for a valid row."""
    return F.expr(_REASON_SQL)


def row_week() -> Column:
    """The week in a landed row's own date; NULL when it isn't a valid ISO date."""
    return F.expr(_WEEK_SQL)


def flag_chart_rows(
    raw: DataFrame,
    countries: Sequence[str] | None = None,
    weeks: tuple[str | None, str | None] | None = None,
) -> DataFrame:
    """Latest-delivery rows with their typed chart columns and a ``reason``.

    ``reason`` is NULL for rows of the clean chart. Among valid rows sharing a
    (country, week, position), one is kept: the later delivery, then the most
    streams, then the smallest ids and texts; the others get
    ``duplicate_position``. The ranking window is keyed by the chart key for
    valid rows and by file and line for rejected ones, so rejected rows (whose
    country and date are often NULL) spread over tasks instead of meeting
    under one NULL key.
    """
    latest = latest_deliveries(raw, countries, weeks)
    typed = latest.selectExpr(
        "*",
        f"{_REASON_SQL} AS reason",
        f"{_WEEK_SQL} AS week",
        f"{_POSITION_INT_SQL} AS position_int",
        f"{_STREAMS_INT_SQL} AS streams_int",
    )
    rank = (
        "row_number() OVER (PARTITION BY "
        "CASE WHEN reason IS NULL THEN country ELSE file_name END, "
        "CASE WHEN reason IS NULL THEN CAST(week AS STRING) ELSE position END, "
        "CASE WHEN reason IS NULL THEN position_int END, reason "
        f"ORDER BY {_KEY_ORDER_SQL})"
    )
    others = [c for c in typed.columns if c != "reason"]
    return typed.selectExpr(
        *[f"`{c}`" for c in others],
        f"CASE WHEN reason IS NULL AND {rank} > 1 THEN '{REJECT_DUPLICATE_POSITION}' ELSE reason END AS reason",
    )


def chart_from_flagged(flagged: DataFrame) -> DataFrame:
    """The clean chart columns of the rows that passed every rule."""
    return flagged.where("reason IS NULL").selectExpr(*_CHART_SQL)


def rejects_from_flagged(flagged: DataFrame) -> DataFrame:
    """The quarantined rows with the raw text that identifies them."""
    return flagged.where("reason IS NOT NULL").selectExpr(
        "file_name", "landed_at", "position", "country", "track_id", "reason"
    )


def clean_chart(
    raw: DataFrame,
    countries: Sequence[str] | None = None,
    weeks: tuple[str | None, str | None] | None = None,
) -> DataFrame:
    """Landed chart rows to the clean typed chart, one row per (country, week, position).

    With ``countries`` or ``weeks`` it returns just those rows of the clean
    chart, reading only them.

    Gives the same rows as the unflagged ones of ``flag_chart_rows`` with one
    shuffle of whole rows less: keeping the first row of each chart key removes
    exact copies too. Each map task cuts its rows to one per key before that
    shuffle, and filters on country, week or position move below it.
    """
    typed = _selected(raw, countries, weeks).selectExpr(
        "*",
        f"{_REASON_SQL} AS reason",
        f"{_WEEK_SQL} AS week",
        f"{_POSITION_INT_SQL} AS position_int",
        f"{_STREAMS_INT_SQL} AS streams_int",
    )
    valid = _of_latest_delivery(typed.where("reason IS NULL").drop("reason"), raw)
    first = f"row_number() OVER (PARTITION BY country, week, position_int ORDER BY {_KEY_ORDER_SQL})"
    return valid.selectExpr("*", f"{first} AS _rank").where("_rank = 1").selectExpr(*_CHART_SQL)


def chart_rejects(raw: DataFrame) -> DataFrame:
    """Landed rows of latest deliveries that the clean chart drops, with one reason each."""
    return rejects_from_flagged(flag_chart_rows(raw))


def file_country(file_name: Column | str = "file_name") -> Column:
    """Country code of a chart file name ``{country}_{period}.csv``."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(f, "_", 1)


def file_period(file_name: Column | str = "file_name") -> Column:
    """Period label of a chart file name: after the first '_', without a final '.csv'."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    after = F.when(F.instr(f, "_") > 0, F.regexp_extract(f, r"(?s)^[^_]*_(.*)$", 1))
    return F.regexp_replace(after, r"\.csv\z", "")


def landing_scan(raw: DataFrame) -> DataFrame:
    """One row per landed file: name parts, latest delivery, row counts and status.

    Built from aggregates only (distinct rows, then per delivery, then per
    file), each combining partially before its shuffle, so the output and every
    exchange shrink to the number of deliveries.
    """
    per_delivery = (
        raw.dropDuplicates()
        .groupBy("file_name", "landed_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("position").rlike(_DIGITS)).alias("usable"),
        )
    )
    per_file = per_delivery.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.max_by(F.struct("rows", "usable"), "landed_at").alias("_latest"),
    )
    return per_file.select(
        "file_name",
        file_country().alias("country"),
        file_period().alias("period"),
        period_week(file_period()).alias("week"),
        "landed_at",
        "deliveries",
        F.col("_latest.rows").alias("rows"),
        F.col("_latest.usable").alias("usable"),
        F.when(F.col("_latest.usable") > 0, F.lit("ok")).otherwise(F.lit("reject")).alias("status"),
    )


def typed_tracks(landed: DataFrame) -> DataFrame:
    """Landed track rows renamed to the tracks table's columns."""
    return landed.selectExpr(
        "item_id AS track_id",
        "track_artist_id AS artist_id",
        "album_name",
        "album_release_date AS release_date",
        "album_release_year AS release_year",
        "track_duration_ms AS duration_ms",
        "track_explict AS explicit",
        "track_popularity AS popularity",
        *schemas.AUDIO_FIELDS,
    ).select(*schemas.TRACK_COLUMNS)


def compact_tracks(landed: DataFrame) -> DataFrame:
    """Landed track files to the typed tracks table, one row per track id.

    Identical files count once; when files of one id differ, the one with the
    highest popularity is taken whole (ties broken by the other fields so the
    result never depends on file order).
    """
    return pick_one_per_key(typed_tracks(landed), "track_id", ("popularity", True)).select(*schemas.TRACK_COLUMNS)


def typed_artists(landed: DataFrame) -> DataFrame:
    """Landed artist rows with the artists table's columns; the no-genre marker
    ``[]`` (and empty text) becomes NULL."""
    return landed.selectExpr(
        "id AS artist_id",
        "name",
        "CASE WHEN genre IS NULL OR genre = '[]' OR genre = '' THEN CAST(NULL AS STRING) ELSE genre END AS genre",
        "genres",
        "popularity AS artist_popularity",
        "followers",
    )


def compact_artists(landed: DataFrame) -> DataFrame:
    """Landed artist files to the typed artists table, one row per artist id."""
    return pick_one_per_key(typed_artists(landed), "artist_id", ("artist_popularity", True)).select(
        *schemas.ARTIST_COLUMNS
    )


def pick_one_per_key(df: DataFrame, key: str, *preference: tuple[str, bool]) -> DataFrame:
    """Keep one row per ``key``: the first by ``preference``, then by every other column.

    ``preference`` items are (column, descending) pairs, NULLs last. The pick is a
    ``min_by`` aggregate over an ordering struct, so it combines partially on
    the map side and a key repeated many times never gathers in one task. The
    full ordering makes the pick independent of row order. The ordering is one
    SQL expression, so a wide row costs a single parse to plan.
    """
    others = [c for c in df.columns if c != key]
    dtypes = dict(df.dtypes)
    parts: list[str] = []
    for name, descending in preference:
        # (is NULL, value): NULLs sort last; negation turns min into max.
        parts.append(f"struct(`{name}` IS NULL, {'-' if descending else ''}`{name}`)")
    for name in others:
        value = f"to_json(`{name}`)" if dtypes[name].startswith(("array", "map", "struct")) else f"`{name}`"
        parts.append(f"struct(`{name}` IS NULL, {value})")
    row = ", ".join(f"`{n}`" for n in others)
    picked = df.groupBy(key).agg(F.expr(f"min_by(struct({row}), struct({', '.join(parts)}))").alias("_row"))
    return picked.select(key, "_row.*")
