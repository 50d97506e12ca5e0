"""Row-level joins and group aggregates that use salting to distribute hot keys across tasks.

Most jobs need neither, because they aggregate by key before joining. Use these when the output
must keep one row per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from monthmill.session import can_broadcast

# Number of salt buckets per hot key.
NUM_SALT_BUCKETS = 1024

# Keys with at least this fraction of all rows are hot. Adaptive query execution (AQE) handles
# the remaining skew.
HOT_KEY_FRACTION = 0.01


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    member: Column | str,
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with unique keys, using an inner, left, semi or anti join.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, one scan of the
    join keys finds at most ``1 / HOT_KEY_FRACTION`` candidates, including all hot keys. Only those
    keys are salted, and only their lookup rows are replicated per salt. The salt is a hash of
    ``member``, which should vary within a key. If ``df`` is expensive to compute, pass
    ``same_keys`` to scan for hot keys instead.

    AQE alone is not enough: it detects skew by compressed size, and the rows of a hot key
    compress well.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    join_keys = [on] if isinstance(on, str) else on
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in join_keys))
    hashed_df = (df if same_keys is None else same_keys).select(key_hash.alias("key"))
    is_hot = key_hash.isin(hashed_df.freqItems(["key"], HOT_KEY_FRACTION).first()[0])
    salted_df = df.withColumn("_salt", when(is_hot, _salt(member)).otherwise(0))
    salts = sequence(lit(0), when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(salts))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    group: str,
    member: str,
    totals: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]],
) -> DataFrame:
    """Add per-``group`` aggregates to each row, like a window function but salted to handle skew.

    ``totals`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    Rows are salted by ``member``, which should vary within a group. A task combines at most
    ``NUM_SALT_BUCKETS`` subtotals per group, and the results are joined back on group and salt.
    Rows with a null group get null totals.
    """
    salted_df = df.withColumn("_salt", _salt(member))
    group_window = Window.partitionBy(group)
    totals_df = salted_df.groupBy(group, "_salt").agg(
        *(
            agg_fn(agg_fn(value)).over(group_window).alias(name)
            for name, (agg_fn, value) in totals.items()
        )
    )
    return salted_df.join(totals_df, [group, "_salt"], "left").drop("_salt")


def _salt(member: Column | str) -> Column:
    return pmod(xxhash64(member), lit(NUM_SALT_BUCKETS)).cast("int")
