"""Exception reports for maintainers of the site master, brand mapping and fixture lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.functions.amounts import MONEY_TYPE, sum_or_zero, sum_money_columns
from tillmarts.functions.labels import reporting_brand
from tillmarts.functions.lines import all_not_null
from tillmarts.operators.enrichment import BRAND_KEYS, brand_groups
from tillmarts.operators.franchise import STORE_KEYS
from tillmarts.operators.measures import SALES
from tillmarts.plans.run import RunContext
from tillmarts.primitives.frames import union_all
from tillmarts.primitives.lookups import join_on
from tillmarts.primitives.ranking import with_rank
from tillmarts.primitives.spelling import fuzzy_join
from tillmarts.settings import UNKNOWN_UNIT, Settings
from tillmarts.sources.reader import Source

LOOKUP_KEYS = {
    "franchise": ["site_number", "region_id"],
    "fixture": ["site_number"],
    "brand": ["brand_desc", "country", "category"],
}


def lookup_fanout_audit(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find duplicate join keys in the lookup tables, with the matching line count and the sales added by fan-out."""
    run = RunContext(spark, source, settings)
    lookups = {
        "franchise": run.franchises.entries,
        "fixture": run.table("site_fixtures"),
        "brand": run.table("brand_mapping"),
    }
    key_columns = list(
        dict.fromkeys(key for keys in LOOKUP_KEYS.values() for key in keys)
    )

    def find_duplicate_keys(name: str) -> DataFrame:
        keys, lookup_df = LOOKUP_KEYS[name], lookups[name]
        row_counts_df = (
            lookup_df.filter(all_not_null(*keys)).groupBy(lookup_df.columns).count()
        )
        key_counts_df = row_counts_df.groupBy(*keys).agg(
            F.sum("count").alias("lookup_rows"), F.count("*").alias("distinct_rows")
        )
        return key_counts_df.filter(F.col("lookup_rows") > 1).withColumn(
            "lookup_name", F.lit(name)
        )

    duplicate_keys_df = union_all(map(find_duplicate_keys, lookups))

    lines_df = run.lines.withColumn("brand_desc", reporting_brand())
    lines_df = lines_df.withColumnsRenamed(
        {"region": "region_id", "unified_category": "category"}
    )
    lookup_name = (
        F.when(F.grouping("region_id") == 0, "franchise")
        .when(F.grouping("site_number") == 0, "fixture")
        .otherwise("brand")
    )
    key_totals_df = lines_df.groupingSets(list(LOOKUP_KEYS.values()), *key_columns).agg(
        lookup_name.alias("lookup_name"),
        F.count("*").alias("line_count"),
        F.sum("sales_usd").alias("sales"),
    )
    return join_on(
        duplicate_keys_df,
        key_totals_df,
        ["lookup_name", *key_columns],
        "left",
        nulls_match=True,
    ).select(
        "lookup_name",
        *key_columns,
        "lookup_rows",
        "distinct_rows",
        F.zeroifnull("line_count").alias("line_count"),
        (F.zeroifnull("sales") * (F.col("lookup_rows") - 1))
        .cast(MONEY_TYPE)
        .alias("excess_sales"),
    )


def unresolved_sites(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find stores whose 'Unknown' business unit the site master can't resolve, with the reason and affected sales."""
    settings = settings or Settings()
    run = RunContext(spark, source, settings)
    stores_df = (
        run.lines.filter(F.col("business_unit") == UNKNOWN_UNIT)
        .groupBy(*STORE_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("sales_usd").alias("amount"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
    )
    is_franchise = F.col("division_desc").isin(*settings.franchise_divisions)
    franchise_counts_df = (
        run.table("site_info")
        .groupBy("site_number")
        .agg(F.count_if(is_franchise).alias("franchise_rows"))
    )
    unit_name_counts_df = run.franchises.entries.groupBy(
        "site_number", F.col("region_id").alias("region")
    ).agg(F.count_if(F.col("bu_simplified_name") != UNKNOWN_UNIT).alias("unit_names"))
    reason = (
        F.when(F.isnull("franchise_rows"), "not_listed")
        .when(F.col("franchise_rows") == 0, "not_franchise")
        .when(F.isnull("unit_names"), "other_region")
        .when(F.col("unit_names") == 0, "no_unit_name")
    )
    return (
        stores_df.join(franchise_counts_df, "site_number", "left")
        .join(unit_name_counts_df, STORE_KEYS, "left")
        .select(
            *STORE_KEYS,
            reason.alias("reason"),
            "line_count",
            "amount",
            "first_date",
            "last_date",
        )
        .filter(all_not_null("reason"))
    )


def unmapped_brands(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Rank unmapped brands, which default to 'Other', by sales within country and category."""
    run = RunContext(spark, source, settings)
    unmapped_df = (
        run.sales_by(*BRAND_KEYS, "site_number")
        .groupBy(*BRAND_KEYS)
        .agg(*sum_money_columns(*SALES), F.count("site_number").alias("site_count"))
        .join(_get_mapped_brands(run), BRAND_KEYS, "left_anti")
    )
    ranked_df = with_rank(
        unmapped_df, ["country", "unified_category"], "sales_cy", "sales_rank"
    )
    return ranked_df.select(*unmapped_df.columns, "sales_rank")


def brand_match_suggestions(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest the closest mapping entry within ``max_edits`` for each unmapped brand, ignoring case and padding."""
    run = RunContext(spark, source, settings)
    mapped_df = _get_mapped_brands(run)
    unmapped_df = (
        run.sales.select(*BRAND_KEYS)
        .distinct()
        .join(mapped_df, BRAND_KEYS, "left_anti")
    )
    candidates_df = mapped_df.withColumn(
        "known_name", _normalize_name("brand_desc")
    ).withColumnsRenamed(
        {"brand_desc": "suggested_brand", "brand_group": "suggested_group"}
    )
    matches_df = fuzzy_join(
        unmapped_df.withColumn("name", _normalize_name("brand_desc")).filter(
            F.btrim("brand_desc", F.lit(" \t")) != ""
        ),
        candidates_df.filter(F.col("known_name") != "").distinct(),
        ["country", "unified_category"],
        max_edits,
    )
    best_matches_df = matches_df.groupBy(*BRAND_KEYS).agg(
        F.min(F.struct("edit_distance", "suggested_brand", "suggested_group")).alias(
            "best"
        )
    )
    return best_matches_df.select(
        *BRAND_KEYS,
        "best.suggested_brand",
        "best.suggested_group",
        "best.edit_distance",
    )


def _get_mapped_brands(run: RunContext) -> DataFrame:
    return brand_groups(run.table("brand_mapping")).filter(all_not_null("brand_group"))


def _normalize_name(name: str) -> Column:
    """Trim and lowercase a column, using an explicit collation to avoid depending on the system locale."""
    return F.collate(
        F.lower(F.collate(F.btrim(name, F.lit(" \t")), "UNICODE")), "UTF8_BINARY"
    )
