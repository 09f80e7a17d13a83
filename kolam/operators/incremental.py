"""Key-set operations for incremental loads.

Key sets stay DataFrames and are applied as joins, so no key list ever
reaches the driver or becomes SQL text.  Spark broadcasts a key set only when
its measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: DataFrame, key: str) -> DataFrame:
    return keys.select(key).where(F.col(key).isNotNull())


def new_rows(src: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``src`` whose non-NULL ``key`` does not occur in ``target``.

    NULL keys are ignored on both sides: a NULL source key would otherwise be
    "new" on every run.
    """
    return src.where(F.col(key).isNotNull()).join(_keys(target, key), key, "left_anti").select(*src.columns)


def with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``; repeated keys add no rows."""
    return df.join(_keys(keys, key), key, "left_semi").select(*df.columns)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``keys``; a NULL key removes nothing."""
    return df.join(_keys(keys, key), key, "left_anti").select(*df.columns)


def has_rows(df: DataFrame) -> bool:
    """True if ``df`` returns any row; stops after the first one."""
    return not df.isEmpty()
