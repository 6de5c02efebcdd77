"""Column expressions on made-up values: album names, eras, dates, URLs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from chartwise.functions.text import clean_album_name, release_era, track_id_from_url


def test_album_names_merge_editions(spark):
    # Made-up album titles with edition suffixes.
    df = spark.createDataFrame(
        [("Hits (Deluxe)",), ("A (x) B (y) C",), ("No Suffix",), ("Open (paren",), ("Live) (2011)",)], "a string"
    )
    got = [r.c for r in df.select(clean_album_name("a").alias("c")).collect()]
    assert got == ["Hits", "A C", "No Suffix", "Open (paren", "Live)"]


def test_release_eras(spark):
    df = spark.createDataFrame([(1979,), (2015,), (2016,), (2021,), (1900,)], "y int")
    assert [r.e for r in df.select(release_era("y").alias("e")).collect()] == ["1970", "2010", "2016", "2021", "1900"]


def test_track_ids_from_urls(spark):
    df = spark.createDataFrame([("https://open.music.example/track/abc",), ("abc",), (None,)], "u string")
    assert [r.t for r in df.select(track_id_from_url(F.col("u")).alias("t")).collect()] == ["abc", "abc", None]
