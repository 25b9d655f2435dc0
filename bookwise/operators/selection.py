"""Column and row selection for model inputs: feature manifests, look-ahead removal, complete rows, first rows.

A manifest is plain text, one column name per line, in the order the model
takes them; blank lines and ``#`` comments are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that look ahead of their bar: the forward deltas and the EWM
# statistics that still include the bar's own delta.
LOOKAHEAD = ("d", "d_mid", "m", "s", "label")


def parse_manifest(text: str) -> list[str]:
    """Column names of a manifest, in order, without blanks, comments or repeats."""
    names: list[str] = []
    for line in text.splitlines():
        name = line.split("#", 1)[0].strip()
        if name and name not in names:
            names.append(name)
    return names


def select_features(df: DataFrame, manifest: str | Sequence[str], keys: Sequence[str] = ("feed_id", "minute")
                    ) -> DataFrame:
    """Keys, then the manifest's columns in its order; a listed column the table lacks is an error."""
    names = parse_manifest(manifest) if isinstance(manifest, str) else list(manifest)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"manifest columns not in the table: {missing}")
    return df.select(*keys, *[n for n in names if n not in keys])


def drop_lookahead(df: DataFrame, keep_debug: bool = False, columns: Sequence[str] = LOOKAHEAD) -> DataFrame:
    """Drop columns that know the future of their bar, unless kept for debugging."""
    return df if keep_debug else df.drop(*[c for c in columns if c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null or NaN in ``cols`` (all columns by default)."""
    cols = list(cols) if cols is not None else df.columns
    ok = F.lit(True)
    for c in cols:
        x = F.col(c)
        bad = x.isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            bad = bad | F.isnan(x)
        ok = ok & ~bad
    return df.filter(ok)


def head_by_time(df: DataFrame, n: int = 1000, time: str = "minute", keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """The first ``n`` rows by time (ties by ``keys``): a top-n, so only n rows per task reach the final step."""
    return df.orderBy(F.col(time), *[F.col(k) for k in keys]).limit(n)
