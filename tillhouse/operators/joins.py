"""Null-safe, skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.frames import quoted


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most one row per join key, using null-safe equality.

    Spark broadcasts the lookup table if its measured size allows. Otherwise both sides are shuffled, and adaptive
    query execution splits skewed partitions over many tasks. It can do that only for a join with its own shuffles,
    and a join on ``=`` shares its shuffle with an adjacent aggregation on the same keys. A join on ``<=>``
    never does, so use this function wherever the keys may be skewed, even if no key is null.
    Two consecutive lookups on the same keys do share a shuffle, so stage the DataFrame between them.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        col(quoted(key)).eqNullSafe(col(quoted(alias)))
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
