"""Repair of single values: spelling variants become the listed text, impossible numbers become null.

Both are column expressions, so a table is repaired in one projection, and repairing a repaired
table changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(text: Column) -> Column:
    """The text without spaces and hyphens, A-Z as a-z."""
    return F.translate(text, ascii_uppercase + " -", ascii_lowercase)


def listed_text(name: str, texts: Sequence[str]) -> Column:
    """The listed text that the value equals but for spaces, hyphens and case; any other value gives null."""
    value = _plain(F.col(name))
    return F.coalesce(*[F.when(value == _plain(F.lit(text)), F.lit(text)) for text in texts])


def number_within(name: str, low: float, high: float) -> Column:
    """The number if it lies in its inclusive range; NaN and any other number give null."""
    return F.when(F.col(name).between(low, high), F.col(name))


def repair(df: DataFrame, texts: Mapping[str, Sequence[str]], ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """All columns with their values repaired, and ``repairs``: names of the changed ones in column order."""
    fixed = {name: listed_text(name, allowed) for name, allowed in texts.items()}
    fixed |= {name: number_within(name, *limits) for name, limits in ranges.items()}
    changed = [F.when(~F.col(name).eqNullSafe(fixed[name]), F.lit(name)) for name in df.columns if name in fixed]
    return df.select(*[fixed.get(name, F.col(name)).alias(name) for name in df.columns], F.array_compact(F.array(*changed)).alias("repairs"))
