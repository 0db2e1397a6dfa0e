"""Loading the newest file of each feed from a folder of real files."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from dimforge.sources.landing import load_latest_extracts


@pytest.fixture()
def landing() -> Path:
    """A made-up landing folder; digits in its folder names are no dates."""
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "in box+1"
    files = {
        "20990101/a/teams_20240101.csv": "id,name\n1,old\n",
        "20990101/a/teams_20240301.csv": 'id,name\n007," a, ""b""\r\nc "\n007," a, ""b""\r\nc "\n,""\n',
        "20990101/a/teams_20240201.csv": "id,name\n2,later written\n",
        "b/teams_20230101.csv": "id,name\n3,é中\n",
        "b/c/undated.csv": "id,name\n4,never\n",
    }
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return root


def test_newest_file_of_each_feed_is_loaded_exactly(spark, warehouse, landing):
    out = load_latest_extracts(spark, str(landing), ["id", "name"], warehouse, "extracts")
    first, day = "20990101/a/teams_.csv", dt.date(2024, 3, 1)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([
        (first, day, "007", ' a, "b"\r\nc '), (first, day, "007", ' a, "b"\r\nc '), (first, day, None, ""),
        ("b/teams_.csv", dt.date(2023, 1, 1), "3", "é中"),
    ], key=repr)
    assert warehouse.read("raw", "extracts").count() == 4


def test_folder_without_dated_files_gives_an_empty_table(spark, warehouse, landing):
    out = load_latest_extracts(spark, str(landing / "b" / "c"), ["id", "name"], warehouse, "extracts")
    assert out.columns == ["feed", "file_date", "id", "name"] and out.count() == 0


def test_another_header_is_an_error(spark, warehouse, landing):
    with pytest.raises(Exception, match="header"):
        load_latest_extracts(spark, str(landing), ["id", "title"], warehouse, "extracts")
