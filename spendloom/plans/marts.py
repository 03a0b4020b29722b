"""The star schema: a campaign dimension, two daily fact tables and a denormalized wide table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.dates import month_start, week_start
from spendloom.functions.measures import MEASURES, sum_measures
from spendloom.operators.joins import lookup_join, join_all_matches, salted_lookup_join
from spendloom.operators.ranking import get_latest_value
from spendloom.plans import staging

FACT_GRAIN = ("date_day", "platform", "campaign_id")
FACT_KEY = "ad_performance_sk"

_LABEL_COLUMNS = ("brand", "product_line", "region")
_FLIGHT_COLUMNS = ("campaign_start_date", "campaign_end_date")


def resolve_canonical_names(candidates: DataFrame) -> DataFrame:
    """Select one ``campaign_name`` per campaign from ``staging.get_name_candidates``.

    Campaigns can be renamed mid-flight, so the name comes from the latest staged row across
    platforms. Ties on the date are broken by the lexicographically greatest name.
    """
    latest = get_latest_value(
        candidates, "campaign_id", "campaign_name", at="report_date"
    )
    return latest.drop("report_date")


def build_campaign_dimension(
    campaigns: DataFrame, canonical_names: DataFrame
) -> DataFrame:
    """Add the name from :func:`resolve_canonical_names` to every campaign metadata row."""
    return salted_lookup_join(campaigns, canonical_names, "campaign_id").selectExpr(
        "campaign_id",
        "campaign_name",
        *_LABEL_COLUMNS,
        *_FLIGHT_COLUMNS,
        "budget_usd",
        "isnotnull(budget_usd) AS has_budget",
    )


def _get_measure_columns(df: DataFrame) -> list[str]:
    return [name for name in MEASURES if name in df.columns]


def ad_fact(meta: DataFrame, google: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build the ad fact: additive measures per day, platform and campaign, with a surrogate key.

    The key is null if the date or campaign ID is null. Measures missing from ``google`` are
    omitted. ``per`` adds staged columns to the grain, such as the delivery date.
    """
    measures = _get_measure_columns(google)
    meta_daily = meta.groupBy("date_day", "campaign_id", *per).agg(
        *sum_measures(*measures)
    )
    columns = (*FACT_GRAIN, *measures, *per)
    return with_fact_key(
        meta_daily.selectExpr("*", "'meta' AS platform")
        .selectExpr(*columns)
        .unionByName(google.selectExpr(*columns))
    )


def with_fact_key(df: DataFrame) -> DataFrame:
    """Prepend the surrogate key column to a DataFrame at the fact grain."""
    key_expr = "md5(string(date_day) || '|' || platform || '|' || string(campaign_id))"
    return df.selectExpr(f"{key_expr} AS {FACT_KEY}", "*")


def ad_rows(meta: DataFrame, google: DataFrame) -> DataFrame:
    """Union the staged rows of both platforms, keeping the fact's grain columns and measures.

    The result aggregates to the same totals as :func:`ad_fact`, so rollups coarser than
    campaign-day can skip building the fact.
    """
    columns = (*FACT_GRAIN, *_get_measure_columns(google))
    return meta.selectExpr(*columns).unionByName(google.selectExpr(*columns))


def build_delivery_fact(
    meta_raw: DataFrame, google_raw: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Build fact rows separately for each raw data delivery, identified by ``landed_on``."""
    delivery_keys = ["landed_on"]
    meta = staging.stage_meta_ads(meta_raw, fx_rates, keep=delivery_keys)
    return ad_fact(
        meta, staging.stage_google_ads(google_raw, per=delivery_keys), per=delivery_keys
    )


def visit_fact(visits: DataFrame, dma_region_map: DataFrame) -> DataFrame:
    """Add the market's region to every visit row. Unmapped markets get a null region."""
    regions = dma_region_map.select("dma_code", "region")
    return lookup_join(visits, regions, "dma_code").selectExpr(
        "date_day",
        "dma_code",
        "dma_name",
        "region",
        "attributed_visits",
        "attribution_window_days",
    )


def build_wide_table(
    fact: DataFrame, dimension: DataFrame, use_broadcast: bool = False
) -> DataFrame:
    """Add campaign attributes and month and week buckets to the ad fact, for dashboards.

    Each fact row appears once per matching dimension row, or once with null attributes if there is
    no match. Set ``use_broadcast`` if the dimension has passed ``joins.fits_broadcast``, to avoid
    shuffling the fact.
    """
    if use_broadcast:
        joined = fact.join(F.broadcast(dimension), "campaign_id", "left")
    else:
        joined = join_all_matches(fact, dimension, "campaign_id")
    return joined.select("*", month_start(), week_start()).selectExpr(
        "date_day",
        "month_start",
        "week_start",
        "platform",
        "campaign_id",
        "campaign_name",
        *_LABEL_COLUMNS,
        "budget_usd",
        "has_budget",
        *_FLIGHT_COLUMNS,
        *MEASURES,
    )


def compute_wide_totals(
    df: DataFrame, dimension: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`build_wide_table` totals by campaign and ``group_cols`` without building it.

    ``df`` must aggregate to the same totals as the fact. It is aggregated before the dimension
    join, so the join shuffles a few rows per campaign rather than one per day.
    """
    attributes = [name for name in group_cols if name in dimension.columns]
    fact_cols = [name for name in group_cols if name not in attributes]
    bucketed = df.withColumns(
        {"month_start": month_start(), "week_start": week_start()}
    )
    totals = bucketed.groupBy("campaign_id", *fact_cols).agg(
        *sum_measures(*_get_measure_columns(df))
    )
    return join_dimension_with_fanout(totals, dimension, attributes)


def join_dimension_with_fanout(
    df: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add ``attributes`` to campaign totals, scaling measures by the matching dimension row count.

    This reproduces the join fan-out in the wide table's totals. Dimension rows with the same
    attributes are collapsed to a count before the join, so even heavy duplication costs one row.
    """
    dimension_counts = dimension.groupBy("campaign_id", *attributes).count()
    select_exprs = (
        f"{name} * nvl(count, 1) AS {name}" if name in measures else name
        for name in df.columns
    )
    return df.join(dimension_counts, "campaign_id", "left").selectExpr(
        *select_exprs, *attributes
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop ad rows with a null date or campaign ID."""
    return df.where("date_day IS NOT NULL AND campaign_id IS NOT NULL")
