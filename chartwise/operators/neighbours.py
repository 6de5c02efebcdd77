"""Nearest neighbours of tracks by sound, through an index of cells around sampled sounds.

Tracks with equal features are one sound, so songs released many times over don't crowd a
task. Sampled sounds are the centres of cells; each sound lies in the cell of its nearest centre
and looks for neighbours in the few cells whose centres are nearest to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.session import materialize

#: Sounds per cell on average, and cells that each sound searches.
CELL, PROBES = 1000, 16
#: Sounds compared with all others of a cell, or with all centres, at once.
ROWS = 256


def scaled_features(tracks: DataFrame, features: Sequence[str]) -> DataFrame:
    """(track_id, sound) of tracks whose features are all finite numbers, each divided by its standard deviation.

    Features that don't vary are left out.
    """
    values = tracks.select("track_id", *[F.col(f).cast("double").alias(f) for f in features])
    complete = values.where(" AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}) AND abs({f}) < double('inf')" for f in features))
    spread = complete.agg(*[F.when(F.min(f) < F.max(f), F.stddev_pop(f)).alias(f) for f in features]).first()
    sound = F.array(*[F.col(f) / F.lit(spread[f]) for f in features if spread[f]]).cast("array<double>")
    return complete.select("track_id", sound.alias("sound"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def nearest_centres(sounds: np.ndarray, centres: np.ndarray, probes: int) -> np.ndarray:
    """Indexes of the ``probes`` nearest centres of each sound, the nearest first."""
    parts = [np.argsort(_distances(sounds[at : at + ROWS], centres), axis=1, kind="stable")[:, :probes] for at in range(0, len(sounds), ROWS)]
    return np.concatenate(parts)


def _closest(seekers: np.ndarray, sounds: np.ndarray, ids: list[list[str]], k: int) -> list[list[dict]]:
    """For each seeker the first ``k`` tracks of a cell by distance, then id."""
    out = []
    for at in range(0, len(seekers), ROWS):
        for row in _distances(seekers[at : at + ROWS], sounds):
            near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1]) if len(row) > k else range(len(row))
            found = sorted((float(row[i]), track) for i in near for track in ids[i])
            out.append([{"distance": d, "track_id": t} for d, t in found[:k]])
    return out


def similar_tracks(tracks: DataFrame, k: int = 10, cell: int = CELL, probes: int = PROBES) -> DataFrame:
    """(track_id, rank, other_track_id, distance): the ``k`` tracks nearest to each of ``tracks`` (track_id, sound).

    Distances are exact, and with few enough tracks for ``probes`` cells so are the neighbours; beyond,
    some of the last ranks may hold a track that is a little farther away. Every track gets
    all its ranks unless fewer others exist. The centres, one for ``cell`` sounds, are held in every task.
    """
    spark = tracks.sparkSession
    first = Window.partitionBy("sound").orderBy("track_id")
    # A track's own entry may be among the nearest, so one more than k is looked for.
    kept = tracks.withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= k + 1)
    sounds = materialize(kept.groupBy("sound").agg(F.array_sort(F.collect_list("track_id")).alias("ids")))
    cells = 1 + sounds.count() // cell
    chosen = sounds.orderBy(F.xxhash64("sound"), "sound").limit(cells).select("sound").toPandas()["sound"]
    centres = spark.sparkContext.broadcast(np.array([*map(list, chosen)], dtype=float))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = nearest_centres(np.array([*map(list, batch["sound"])], dtype=float), centres.value, probes)
                yield batch.assign(cells=[*near.astype(int)])

    def searched(seekers: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(seekers):
            return pd.DataFrame({"sound": [], "near": []})
        matrix = [np.array([*map(list, side["sound"])], dtype=float) for side in (seekers, held)]
        return pd.DataFrame({"sound": seekers["sound"], "near": _closest(*matrix, [*map(list, held["ids"])], k + 1)})

    near_type = "array<struct<distance: double, track_id: string>>"
    located = materialize(sounds.mapInPandas(placed, "sound array<double>, ids array<string>, cells array<int>"))
    seekers = located.select("sound", F.explode("cells").alias("cell")).groupBy("cell")
    holders = located.select("sound", "ids", F.col("cells")[0].alias("cell")).groupBy("cell")
    found = seekers.cogroup(holders).applyInPandas(searched, f"sound array<double>, near {near_type}")
    best = found.groupBy("sound").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["track_id"] != F.col("track_id")), 1, k)
    ranked = tracks.join(best, "sound").select("track_id", F.posexplode(others).alias("place", "near"))
    return ranked.select("track_id", (F.col("place") + 1).alias("rank"), F.col("near.track_id").alias("other_track_id"), "near.distance")
