"""Whole-table projections: renames, constants, casts and NULL cleaning, each as one ``select``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.context import RunContext
from dimforge.functions.text import blank_to_null as _blank
from dimforge.functions.text import sentinel_to_null as _sentinel


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, rename and order columns: ``{input_name: output_name}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def add_constants(df: DataFrame, values: Mapping[str, tuple[object, str] | Column]) -> DataFrame:
    """Add literal tags and typed NULL placeholders: ``{name: (value, type)}`` or a Column."""
    cols = {}
    for name, v in values.items():
        cols[name] = v if isinstance(v, Column) else F.lit(v[0]).cast(v[1])
    return df.withColumns(cols)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns if present, ignoring letter case."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(c) for c in df.columns if c.lower() not in wanted])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast the named columns; unreadable values become NULL unless ``strict``."""
    lowered = {k.lower(): v for k, v in types.items()}
    out = []
    for c in df.columns:
        t = lowered.get(c.lower())
        if t is None:
            out.append(F.col(c))
        else:
            out.append((F.col(c).cast(t) if strict else F.col(c).try_cast(t)).alias(c))
    return df.select(*out)


def align_types(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Cast every column shared with ``target_schema`` to the target's type; keep the rest."""
    types = {f.name.lower(): f.dataType for f in target_schema.fields}
    out = []
    for f in source.schema.fields:
        t = types.get(f.name.lower())
        out.append(F.col(f.name) if t is None or t == f.dataType else F.col(f.name).try_cast(t).alias(f.name))
    return source.select(*out)


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}


def sentinel_to_null(df: DataFrame, token: str = "NULL") -> DataFrame:
    """Turn the exact text ``token`` into NULL in every text column; other columns untouched."""
    text = _string_columns(df)
    return df.select(*[_sentinel(c, token).alias(c) if c in text else F.col(c) for c in df.columns])


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn ``''`` into NULL in the named columns, without trimming."""
    wanted = set(cols)
    return df.select(*[_blank(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default in the named columns."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def stamp_audit(df: DataFrame, ctx: RunContext, columns: Mapping[str, str]) -> DataFrame:
    """Add run stamps: ``{name: kind}`` with kind ``timestamp``, ``timestamp_ntz``, ``date`` or ``user``."""
    makers = {"timestamp": ctx.ts, "timestamp_ntz": ctx.ts_ntz, "date": ctx.date, "user": ctx.user_col}
    return df.withColumns({name: makers[kind]() for name, kind in columns.items()})
