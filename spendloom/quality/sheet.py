"""Audits of errors in the manually maintained campaign sheet and their downstream impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import safe_divide, sum_dollars
from spendloom.functions.dates import week_start
from spendloom.operators.joins import salted_lookup_join
from spendloom.operators.ranking import first_per_group
from spendloom.plans.answers import SALES_REGIONS, RegionScope

LABEL_COLUMNS = ("brand", "product_line", "region")
ATTRIBUTE_COLUMNS = (
    *LABEL_COLUMNS,
    "campaign_start_date",
    "campaign_end_date",
    "budget_usd",
)


def find_attribute_conflicts(campaigns: DataFrame) -> DataFrame:
    """Find attributes that conflict across a campaign's rows, with their min and max values.

    Nulls do not count as conflicts. Duplicate rows without a conflict can be merged without review.
    """

    def min_max_sql(name: str) -> str:
        dtype = "DECIMAL(28, 6)" if name == "budget_usd" else "STRING"
        min_sql, max_sql = (
            f"string(CAST({agg}({name}) AS {dtype}))" for agg in ("min", "max")
        )
        return f"""struct('{name}' AS attribute, {min_sql} AS least_value,
                          {max_sql} AS greatest_value, min({name}) < max({name}) AS differs)"""

    return (
        campaigns.where("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS listings"),
            F.expr(
                f"array({', '.join(map(min_max_sql, ATTRIBUTE_COLUMNS))}) AS attributes"
            ),
        )
        .selectExpr("campaign_id", "listings", "inline(attributes)")
        .where("differs")
        .drop("differs")
    )


def find_label_variants(campaigns: DataFrame) -> DataFrame:
    """Find labels that differ from their most common spelling only in case or surrounding spaces.

    Labels are matched exactly, so a variant splits a brand's totals or is excluded from its region.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in LABEL_COLUMNS)
    spellings = (
        campaigns.selectExpr(
            f"stack({len(LABEL_COLUMNS)}, {stack_args}) AS (attribute, spelling)"
        )
        .where("spelling IS NOT NULL")
        .groupBy("attribute", "spelling")
        .agg(F.expr("count(*) AS listings"))
        .selectExpr("*", "attribute || ':' || lower(trim(spelling)) AS label")
    )
    canonical = first_per_group(
        spellings, ["label"], [F.desc("listings"), "spelling"]
    ).selectExpr("label", "spelling AS usual_spelling", "listings AS usual_listings")
    return (
        salted_lookup_join(spellings, canonical, "label")
        .where("spelling != usual_spelling")
        .drop("label")
    )


def compute_regional_coverage(
    wide: DataFrame, visit_fact: DataFrame, regions: RegionScope = SALES_REGIONS
) -> DataFrame:
    """Break down weekly spend by its coverage in the store-visit comparison, treating nulls as 0.

    The comparison silently excludes campaigns with an out-of-scope or null region, as well as
    ``no_visits_spend_usd``: national and local spend that maps to no region with visit rows in
    that week.
    """
    regions_with_visits = (
        visit_fact.where("region IS NOT NULL")
        .groupBy(week_start())
        .agg(F.collect_set("region").alias("visited"))
    )
    local_sql = ", ".join(f"'{name}'" for name in regions.local)
    conditions = {
        "national_spend_usd": f"region = '{regions.national}'",
        "local_spend_usd": f"region IN ({local_sql})",
        "other_region_spend_usd": f"region NOT IN ('{regions.national}', {local_sql})",
        "no_region_spend_usd": "region IS NULL",
        "no_visits_spend_usd": f"""region IN ('{regions.national}', {local_sql}) AND visited IS NULL
            OR region IN ({local_sql}) AND NOT array_contains(visited, region)""",
        "spend_usd": "true",
    }
    sums = (
        sum_dollars(f"if({cond}, spend, 0)").alias(name)
        for name, cond in conditions.items()
    )
    excluded_spend = (
        "other_region_spend_usd + no_region_spend_usd + no_visits_spend_usd"
    )
    return (
        wide.where("week_start IS NOT NULL")
        .groupBy("week_start", "region")
        .agg(sum_dollars("zeroifnull(spend_usd)").alias("spend"))
        .join(regions_with_visits, "week_start", "left")
        .groupBy("week_start")
        .agg(*sums)
        .withColumn("left_out_share", safe_divide(excluded_spend, "spend_usd"))
    )
