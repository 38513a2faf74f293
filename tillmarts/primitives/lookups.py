"""Join rows with skewed keys to a table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT = "spark.tillmarts.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Minimum fraction of rows for a key to count as hot, so there are at most 1 / HOT_KEY_THRESHOLD hot keys.
HOT_KEY_THRESHOLD = 0.002
HOT_KEY_SALT_BUCKETS = 512

# Broadcast size of one 64-bit Bloom filter word and its index.
FILTER_WORD_BYTES = 48


def fits_in_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within ``spark.tillmarts.broadcastLimitBytes``."""
    size_exprs = [f"{16 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"4L * coalesce(octet_length(cast(`{name}` as string)), 0)"
            )
    ((size_bytes,),) = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= broadcast_limit(df)


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT)))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    spread_by: Sequence[str] = (),
    small: bool | None = None,
) -> DataFrame:
    """Join on ``keys``, which must have the same names and types on both sides.

    A small lookup is broadcast to avoid shuffling ``facts``. A larger one uses a shuffle join that
    salts each hot key across many tasks with a hash of ``spread_by`` (default: all columns of
    ``facts``). Exact duplicate rows get the same salt; Spark's adaptive skew join splits those.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. To skip the size check, set ``small`` to an
    earlier ``fits_in_broadcast`` result for a table at least as large as the lookup.
    """
    if fits_in_broadcast(lookup) if small is None else small:
        return join_on(facts, F.broadcast(lookup), keys, how, nulls_match)

    key_hash = F.xxhash64(*keys)
    ((hot_hashes,),) = (
        facts.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_THRESHOLD)
        .collect()
    )
    salt_buckets = F.when(key_hash.isin(hot_hashes), HOT_KEY_SALT_BUCKETS).otherwise(1)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*(spread_by or facts.columns)), salt_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return join_on(
        salted_facts, replicated_lookup, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on ``keys``, keeping the left key columns. ``nulls_match`` enables null-safe equality."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def split_by_candidate_keys(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may be in ``candidates`` and the rest.

    This lets a step that affects only a few keys avoid shuffling most rows. If there are too many keys
    to broadcast, a Bloom filter within the broadcast limit is used instead, which allows some false
    positives. ``candidates`` should be staged.
    """
    hashes = candidates.select(F.xxhash64(*keys).alias("_listed"))
    if fits_in_broadcast(hashes):
        hash_matches = F.xxhash64(*keys) == F.col("_listed")
        return df.join(F.broadcast(hashes), hash_matches, "semi"), df.join(
            F.broadcast(hashes), hash_matches, "anti"
        )
    num_words = broadcast_limit(candidates) // FILTER_WORD_BYTES
    if num_words < 1:
        return df, df.limit(0)
    word_index = F.pmod(F.shiftright("_listed", 18), F.lit(num_words))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_listed, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    hashed = df.withColumn("_listed", F.xxhash64(*keys)).withColumn("_word", word_index)
    probed = hashed.join(F.broadcast(bloom), "_word", "left")
    might_contain = bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask)
    return probed.filter(might_contain).select(*df.columns), probed.filter(
        ~might_contain
    ).select(*df.columns)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a group to one task.

    ``df`` is read several times, so it should be staged.
    """
    return join_lookup(
        df, df.groupBy(*keys).agg(*aggregates), keys, "inner", nulls_match=True
    )
