"""Entity resolution for product keys that refer to the same item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.lines import all_not_null
from tillmarts.primitives.components import with_component
from tillmarts.primitives.lookups import join_lookup, with_group_totals
from tillmarts.sources.reader import Source, read_lines
from tillmarts.sources.scratch import stage


def product_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group product keys that share a UPC, directly or transitively, so re-keyed items can be compared across years.

    ``master_key`` is the smallest product key in each connected component.
    """
    lines = read_lines(spark, source).filter(all_not_null("product_key"))
    product_upcs = stage(
        lines.select("product_key", F.nullif("upc", F.lit("")).alias("upc")).distinct()
    )

    # Linking each key to the smallest key for its UPC gives the same connected components as linking all pairs.
    edges = with_group_totals(
        product_upcs.filter(all_not_null("upc")),
        ["upc"],
        F.min("product_key").alias("first_key"),
    )
    components = stage(
        with_component(
            product_upcs,
            "product_key",
            edges.select("product_key", "first_key"),
            "master_key",
        )
    )

    group_sizes = components.groupBy("master_key").agg(
        F.count_distinct("product_key").alias("group_size"),
        F.count_distinct("upc").alias("upc_count"),
    )
    products = components.select("product_key", "master_key").distinct()
    return join_lookup(products, group_sizes, ["master_key"], "inner").select(
        *products.columns, "group_size", "upc_count"
    )
