"""Landing-file names: the feed a file belongs to and the date in its name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    return F.substring_index(_col(path), "/", -1)


def folder(path: Column | str) -> Column:
    """Everything before the last ``/``; NULL when the path has none."""
    p = _col(path)
    return F.when(p.contains("/"), F.substring(p, F.lit(1), F.length(p) - F.length(file_name(p)) - 1))


def path_date(path: Column | str) -> Column:
    """The first eight consecutive digits of the file name; NULL when there are none."""
    return F.nullif(F.regexp_extract(file_name(path), r"([0-9]{8})", 1), F.lit(""))


def path_feed(path: Column | str) -> Column:
    """The feed of a file: its folder and the file name with the date and all after it as ``.csv``.

    An undated file is a feed of its own, named by its full path.
    """
    p = _col(path)
    name = file_name(p)
    undated_name = F.regexp_replace(name, r"(?s)[0-9]{8}.*$", ".csv")
    dated = F.when(p.contains("/"), F.concat(folder(p), F.lit("/"), undated_name)).otherwise(undated_name)
    return F.when(path_date(p).isNull(), p).otherwise(dated)
