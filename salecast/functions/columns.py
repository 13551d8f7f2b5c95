"""Picking columns by name pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame


def columns_matching(df: DataFrame, *substrings: str) -> list[str]:
    """Names of the columns containing any of ``substrings``, in frame order."""
    return [c for c in df.columns if any(s in c for s in substrings)]


def select_matching(df: DataFrame, *substrings: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus every column whose name contains a substring."""
    picked = [c for c in columns_matching(df, *substrings) if c not in keep]
    return df.select(*keep, *picked)


def drop_matching(df: DataFrame, *substrings: str, unless: tuple[str, ...] = ()) -> DataFrame:
    """Drop columns containing a substring, except those containing one of ``unless``."""
    gone = [c for c in columns_matching(df, *substrings) if not any(u in c for u in unless)]
    return df.drop(*gone)
