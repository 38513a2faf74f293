"""Identify which categories use each sub-category name.

Sales are matched to statuses by sub-category, ignoring category. Most names belong to a single non-liquor
category, so their sales always match exactly one status. Finding those names up front, with a scan of two
small columns, lets most lines skip the aggregation by site and week.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmarts.functions.lines import all_not_null
from tillmarts.settings import LIQUOR

log = logging.getLogger(__name__)

MAX_PAIRS = 5_000


class SubCategoryFilter:
    """Conditions on ``unified_sub_category`` that may hold for too many names, but never for too few.

    With more than ``max_pairs`` pairs of category and name they hold for all, which is slower but as exact.
    """

    def __init__(self, lines: DataFrame, max_pairs: int = MAX_PAIRS) -> None:
        columns = ["unified_category", "unified_sub_category"]
        self._pairs = (
            lines.filter(all_not_null(*columns))
            .select(*columns)
            .distinct()
            .take(max_pairs + 1)
        )
        self._complete = len(self._pairs) <= max_pairs
        if not self._complete:
            log.warning(
                "Over %d pairs of category and sub-category: all lines are summed per site and week",
                max_pairs,
            )

    def used_by(self, category: str) -> Column:
        return self._one_of(
            name for parent_category, name in self._pairs if parent_category == category
        )

    def contested(self) -> Column:
        """Return a predicate for sales that may match no status (liquor) or several (shared sub-category names)."""
        category_counts = Counter(name for _, name in self._pairs)
        return self._one_of(
            name
            for category, name in self._pairs
            if category == LIQUOR or category_counts[name] > 1
        )

    def _one_of(self, names: Iterable[str]) -> Column:
        return (
            F.col("unified_sub_category").isin(sorted(set(names)))
            if self._complete
            else F.lit(True)
        )
