"""Fuzzy-match names by edit distance without a cross join.

Each reference name is split into ``max_edits + 1`` segments. Any name within that distance contains one
segment unchanged and near its original position, so an equi-join on segments finds every match (Li, Deng,
Wang and Feng, "Pass-Join", 2011). Every name expands to the same small number of rows, whatever its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmarts.primitives.lookups import join_lookup

BLOCKING_KEYS = ["_length", "_number", "_piece"]


def fuzzy_join(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Join ``df`` to ``reference_df`` on ``keys`` where ``name`` is within ``max_edits`` of the reference's ``known_name``.

    Adds ``edit_distance``, in code points. A matching pair appears once per shared segment.
    """
    num_segments = max_edits + 1

    def hash_segment(name_col: str, shift: Column | int) -> Column:
        start, end = (
            F.floor(F.col("_length") * (F.col("_number") + step) / num_segments).cast(
                "int"
            )
            for step in (0, 1)
        )
        return F.when(
            start + shift >= 0,
            F.xxhash64(F.substring(name_col, start + shift + 1, end - start)),
        )

    reference_segments = (
        reference_df.withColumn("_length", F.length("known_name"))
        .withColumn("_number", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("_piece", hash_segment("known_name", 0))
    )

    # Bound the shifts: some unchanged segment has no more edits than segments before it, and likewise after it.
    probe_offsets = [
        f"struct({length_diff} AS _longer, {segment_index} AS _number, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    probes = (
        df.selectExpr("*", f"inline(array({', '.join(probe_offsets)}))")
        .withColumn("_length", F.length("name") - F.col("_longer"))
        .withColumn("_piece", hash_segment("name", F.col("_shift")))
    )

    candidate_pairs = join_lookup(
        probes, reference_segments, [*keys, *BLOCKING_KEYS], "inner", spread_by=["name"]
    )
    scored_pairs = candidate_pairs.withColumn(
        "edit_distance", F.levenshtein("name", "known_name", max_edits)
    )
    return scored_pairs.filter(F.col("edit_distance") >= 0).drop(
        *BLOCKING_KEYS, "_longer", "_shift"
    )
