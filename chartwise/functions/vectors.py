"""Vector expressions on fixed lists of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cosine(a_cols: Sequence[Column], b_cols: Sequence[Column]) -> Column:
    """Cosine similarity of two equally long vectors given as columns.

    0 when either norm is 0; NULL when any element is NULL.
    """
    if len(a_cols) != len(b_cols):
        raise ValueError("vectors differ in length")
    dot = sum((a * b for a, b in zip(a_cols, b_cols)), F.lit(0.0))
    na = sum((a * a for a in a_cols), F.lit(0.0))
    nb = sum((b * b for b in b_cols), F.lit(0.0))
    any_null = None
    for c in list(a_cols) + list(b_cols):
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return (
        F.when(any_null, F.lit(None).cast("double"))
        .when((na == 0) | (nb == 0), F.lit(0.0))
        .otherwise(dot / (F.sqrt(na) * F.sqrt(nb)))
    )


def cosine_sql(a_names: Sequence[str], b_names: Sequence[str]) -> str:
    """The same cosine as one SQL expression over named columns.

    Built as text so a wide vector costs one expression parse instead of a
    round trip per element.
    """
    if len(a_names) != len(b_names):
        raise ValueError("vectors differ in length")

    def q(name: str) -> str:
        return f"`{name}`"

    any_null = " OR ".join(f"{q(c)} IS NULL" for c in list(a_names) + list(b_names))
    dot = "0.0D" + "".join(f" + {q(a)} * {q(b)}" for a, b in zip(a_names, b_names))
    na = "0.0D" + "".join(f" + {q(a)} * {q(a)}" for a in a_names)
    nb = "0.0D" + "".join(f" + {q(b)} * {q(b)}" for b in b_names)
    return (
        f"CASE WHEN {any_null} THEN CAST(NULL AS DOUBLE) WHEN ({na}) = 0 OR ({nb}) = 0 THEN 0.0D "
        f"ELSE ({dot}) / (sqrt({na}) * sqrt({nb})) END"
    )
