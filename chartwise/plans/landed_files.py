"""Rebuild the curated tables from folders of files, as the collectors leave them.

Chart files are CSV downloads, raw or annotated; tracks and artists are JSON files of one
object each. Every file is opened once: its rows go to a landed table, from which
the curated tables and the report of unreadable files are made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import compaction
from chartwise.operators.metadata import with_song_facts
from chartwise.plans.ingest import write_chart_tables
from chartwise.sources import landing
from chartwise.sources.schemas import LANDED_ARTIST, LANDED_TRACK
from chartwise.sources.versions import replace_table


def refresh_from_files(spark: SparkSession, charts: str, tracks: str, artists: str, out_dir: str) -> DataFrame:
    """Replace the tables chart, rejects, tracks, artists and unreadable_files under ``out_dir``.

    ``charts``, ``tracks`` and ``artists`` are folders, searched at any depth; files of one
    name are deliveries of one chart, of which the one modified last counts. Returns the chart with
    facts of its songs (see ``with_song_facts``). The order of files doesn't matter.
    """
    with landing.small_files(spark):
        lines = replace_table(landing.scan_raw_charts(spark, charts), os.path.join(out_dir, "landed_charts"))
        entities = {
            name: replace_table(landing.read_entity_files(spark.read, path, schema), os.path.join(out_dir, f"landed_{name}"))
            for name, path, schema in (("tracks", tracks, LANDED_TRACK), ("artists", artists, LANDED_ARTIST))
        }
    chart, _ = write_chart_tables(lines, out_dir)
    known = {"tracks": entities["tracks"].where("item_id IS NOT NULL"), "artists": entities["artists"].where("id IS NOT NULL")}
    track_table = replace_table(compaction.compact_tracks(known["tracks"]), os.path.join(out_dir, "tracks"))
    artist_table = replace_table(compaction.compact_artists(known["artists"]), os.path.join(out_dir, "artists"))
    unreadable = compaction.landing_scan(lines).where("status = 'reject'").select(F.lit("charts").alias("kind"), "file_name")
    for name, key in (("tracks", "item_id"), ("artists", "id")):
        unreadable = unreadable.union(entities[name].where(F.col(key).isNull()).select(F.lit(name), "file_name"))
    replace_table(unreadable, os.path.join(out_dir, "unreadable_files"))
    return with_song_facts(chart, track_table, artist_table)
