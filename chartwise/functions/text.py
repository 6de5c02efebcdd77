"""Text expressions: genre families, album names, release eras, track ids.

All are built-in Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre keywords in precedence order; when several occur in one genre the LAST
# one in this list names the family ("indie rock" -> indie, "trap latino" -> rap).
GENRE_KEYWORDS = (
    "alternative",
    "metal",
    "dance",
    "pop",
    "jazz",
    "rock",
    "hip hop",
    "rap",
    "r&b",
    "soul",
    "reggae",
    "punk",
    "classical",
    "indie",
    "folk",
    "house",
)

# Local genres that the Polish variant of the mapping keeps unfolded.
POLISH_KEEP = ("polish alternative",)

# Families studied separately as niche genres.
NICHE_FAMILIES = ("metal", "jazz", "classical", "soul")

TRACK_URL_PREFIX = "https://open.music.example/track/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_family(genre: Column | str, keep: Sequence[str] = (), keywords: Sequence[str] = GENRE_KEYWORDS) -> Column:
    """Fold a raw genre into its family by lower-cased substring match.

    The last matching keyword wins; a genre with no keyword stays as it is, and
    a genre containing any ``keep`` text is returned unchanged. Given a column
    name, the mapping is one SQL CASE expression.
    """
    if isinstance(genre, str):
        return F.expr(genre_family_sql(f"`{genre}`", keep, keywords))
    g = genre
    low = F.lower(g)
    expr = None
    for kw in reversed(list(keywords)):
        cond = low.contains(kw)
        expr = F.when(cond, F.lit(kw)) if expr is None else expr.when(cond, F.lit(kw))
    family = expr.otherwise(g) if expr is not None else g
    for k in keep:
        family = F.when(low.contains(k), g).otherwise(family)
    return family


def genre_family_sql(genre: str, keep: Sequence[str] = (), keywords: Sequence[str] = GENRE_KEYWORDS) -> str:
    """The same mapping as SQL text, for SQL statements of query results."""
    low = f"lower({genre})"
    branches = " ".join(f"WHEN contains({low}, '{kw}') THEN '{kw}'" for kw in reversed(list(keywords)))
    family = f"CASE {branches} ELSE {genre} END"
    for k in keep:
        family = f"CASE WHEN contains({low}, '{k}') THEN {genre} ELSE {family} END"
    return family


def clean_album_name(album: Column | str) -> Column:
    """Drop the text from the first ' (' through the last later ')'.

    Editions merge: 'Hits (Deluxe)' -> 'Hits', 'A (x) B (y) C' -> 'A C'.
    """
    return F.regexp_replace(_col(album), r"(?s) \(.*\)", "")


def release_era(year: Column | str, cutoff: int = 2016) -> Column:
    """Release era as text: the year itself from ``cutoff`` on, else its decade."""
    y = _col(year)
    decade = (F.floor(y / F.lit(10)) * F.lit(10)).cast("int")
    return F.when(y >= F.lit(cutoff), y.cast("string")).otherwise(decade.cast("string"))


def track_id_from_url(url: Column | str, prefix: str = TRACK_URL_PREFIX) -> Column:
    """Strip the literal track-URL prefix; other strings pass through."""
    u = _col(url)
    return F.when(u.startswith(prefix), F.substr(u, F.lit(len(prefix) + 1))).otherwise(u)


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty."""
    return F.coalesce(_col(c), F.lit("")) == F.lit("")


def pair_label(a: Column | str, b: Column | str, sep: str = " - ") -> Column:
    """'a - b' label; NULL when either side is NULL."""
    return F.concat(_col(a), F.lit(sep), _col(b))
