"""Jobs over made-up landed files: raw downloads, annotated ones, error pages and broken JSON in one place."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from chartwise.sources.landing import read_entity_files, small_files
from chartwise.sources.schemas import CHART_CSV_FIELDS, LANDED_ARTIST

RAW = ',,,"Note, made up",\nPosition,Track Name,Artist,Streams,URL\n'
LINK = "https://open.music.example/track/"
WEEK = "2020-01-03--2020-01-10"


def land(folder: Path, name: str, text: str, at: int) -> None:
    path = folder / str(at) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    os.utime(path, (1_600_000_000 + at,) * 2)


@pytest.fixture
def folders(tmp_path):
    """Two parts of files, the second holding a revision, an error page and late metadata."""

    def first():
        land(tmp_path / "charts", f"pl_{WEEK}.csv", f'{RAW}1,"Say ""yes"", now","A, B",100,{LINK}t1\n2,Old,C,90,t2\n', 1)
        land(tmp_path / "charts", f"de_{WEEK}.csv", f"{','.join(CHART_CSV_FIELDS)}\n1,Lied,D,n/a,{LINK}t3,t3,de,2020-01-03\n", 2)
        land(tmp_path / "charts", f"fr_{WEEK}.csv", f"{RAW}1,Chanson,E,5,{LINK}t1\n", 3)
        land(tmp_path / "tracks", "t1.json", json.dumps({"item_id": "t1", "track_popularity": 3, "track_artist_id": "a1"}), 1)
        land(tmp_path / "artists", "a1.json", json.dumps({"id": "a1", "name": "A", "genre": "pop", "popularity": 1}), 1)

    def second():
        land(tmp_path / "charts", f"pl_{WEEK}.csv", f"{RAW}1,Song,A,120,{LINK}t1\n", 4)
        land(tmp_path / "charts", f"fr_{WEEK}.csv", "<html>\n<p>Sorry, try later</p>\n", 5)
        land(tmp_path / "tracks", "t3.json", json.dumps({"item_id": "t3", "album_release_year": 1999, "track_artist_id": "a3"}, indent=1), 2)
        land(tmp_path / "tracks", "cut.json", '{"item_id": "t9", ', 2)
        land(tmp_path / "artists", "a3.json", json.dumps({"id": "a3", "name": "D", "genre": [], "genres": []}), 2)

    return tmp_path, first, second


EXPECTED = {("pl", 1, "Song", "t1", 3, None, "pop"), ("de", 1, "Lied", "t3", None, 1999, None)}


def facts(df) -> set[tuple]:
    return {tuple(r) for r in df.select("country", "position", "track_name", "track_id", "popularity", "release_year", "genre").collect()}


def test_small_files_share_the_tasks_that_look_them_up(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for number in range(8 * cores):
        land(tmp_path, f"a{number}.json", json.dumps({"id": f"a{number}"}), 1)
    paths = [str(path) for path in tmp_path.rglob("*.json")]
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "4")
    spark.sparkContext.setJobGroup("look up small files", "")
    try:
        with small_files(spark):
            found = read_entity_files(spark.read, paths, LANDED_ARTIST)
        status = spark.sparkContext.statusTracker()
        stages = [s for job in status.getJobIdsForGroup("look up small files") for s in status.getJobInfo(job).stageIds]
        assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= 4 * cores
        assert found.count() == len(paths)
    finally:
        spark.conf.set(threshold, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
