"""Staging layer: one cleaned relation per source. All raw data cleaning happens here."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import convert_to_dollars, micros_to_dollars
from spendloom.operators.ranking import first_per_group
from spendloom.sources import schemas

# Duplicates of a campaign-day are ranked by these metrics in order, descending with nulls last.
GOOGLE_METRICS = ("impressions", "cost_micros", "clicks", "conversions")

_CAMPAIGN_DAY_KEY = ("report_date", "campaign_id")


def stage_meta_ads(
    raw: DataFrame, fx_rates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage all Meta ad rows, converting spend to USD rounded to cents.

    A null currency defaults to USD, and a currency with no FX rate uses a rate of 1. Null
    conversions and conversion value become 0; conversion value is not currency-converted.
    ``keep`` lists extra columns to pass through: raw columns or the FX rate, ``usd_per_unit``.
    """
    # Safe to broadcast: there is one row per currency, regardless of ad volume.
    rates = F.broadcast(
        fx_rates.selectExpr("currency AS reported_currency", "usd_per_unit")
    )
    return (
        schemas.cast_to_schema(raw, schemas.META_ADS)
        .selectExpr("*", "nvl(upper(currency), 'USD') AS reported_currency")
        .join(rates, "reported_currency", "left")
        .withColumn("dollars", convert_to_dollars("spend_usd", "nvl(usd_per_unit, 1)"))
        .selectExpr(
            "report_date AS date_day",
            "'meta' AS platform",
            "campaign_id",
            "campaign_name AS campaign_name_raw",
            "adset_id",
            "ad_id",
            "upper(objective) AS objective",
            "placement",
            "impressions",
            "clicks",
            "reported_currency",
            "spend_usd AS spend_local",
            "dollars AS spend_usd",
            "zeroifnull(conversions) AS conversions",
            "zeroifnull(conversion_value_usd) AS conversion_value_usd",
            *keep,
        )
    )


def _metric_sort_order() -> list[Column]:
    return [F.desc(name) for name in GOOGLE_METRICS]


def _dedup_sort_order() -> list[Column]:
    """Return a total ordering: descending metrics, ascending labels, descending conversion value."""
    return [
        *_metric_sort_order(),
        F.asc_nulls_last("campaign_name"),
        F.asc_nulls_last("advertising_channel_type"),
        F.desc("conversions_value_micros"),
    ]


def stage_google_ads(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate Google Ads by campaign and day, converting micros to dollars rounded to cents.

    The export contains duplicate campaign-days; the row with the most impressions, then the highest
    cost, is kept. Nulls are preserved. ``per`` adds raw columns to the deduplication key.
    """
    typed = schemas.cast_to_schema(raw, schemas.GOOGLE_ADS)
    return (
        first_per_group(typed, [*_CAMPAIGN_DAY_KEY, *per], _dedup_sort_order())
        .withColumns(
            {
                "spend_usd": micros_to_dollars("cost_micros"),
                "conversion_value_usd": micros_to_dollars("conversions_value_micros"),
            }
        )
        .selectExpr(
            "report_date AS date_day",
            "'google' AS platform",
            "campaign_id",
            "campaign_name AS campaign_name_raw",
            "advertising_channel_type AS channel_type",
            "impressions",
            "clicks",
            "spend_usd",
            "conversions",
            "conversion_value_usd",
            *per,
        )
    )


def stage_google_metrics(raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`stage_google_ads` without labels or conversion value.

    Those columns only break ties between duplicates with equal metrics, so they can be pruned.
    """
    typed = schemas.cast_to_schema(raw, schemas.GOOGLE_ADS)
    return (
        first_per_group(typed, _CAMPAIGN_DAY_KEY, _metric_sort_order())
        .withColumn("spend_usd", micros_to_dollars("cost_micros"))
        .selectExpr(
            "report_date AS date_day",
            "'google' AS platform",
            "campaign_id",
            "impressions",
            "clicks",
            "spend_usd",
            "conversions",
        )
    )


def get_name_candidates(meta_raw: DataFrame, google_raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_reported_names` that could be a campaign's latest staged name.

    Rows dropped by deduplication must not supply a name, so for Google Ads only the top-ranked row
    on each campaign's latest date is kept.
    """
    google_typed = schemas.cast_to_schema(google_raw, schemas.GOOGLE_ADS)
    order_by = [
        F.desc("report_date"),
        *_metric_sort_order(),
        F.asc_nulls_last("campaign_name"),
    ]
    google_latest = first_per_group(google_typed, ["campaign_id"], order_by)
    return get_reported_names(
        schemas.cast_to_schema(meta_raw, schemas.META_ADS), google_latest
    )


def store_visits(raw: DataFrame) -> DataFrame:
    """Cast store visits to the declared schema. Missing days are unmeasured, so not zero-filled."""
    typed = schemas.cast_to_schema(raw, schemas.STORE_VISITS).selectExpr(
        *schemas.STORE_VISITS.names
    )
    return typed.withColumnRenamed("report_date", "date_day")


def campaign_metadata(raw: DataFrame) -> DataFrame:
    """Cast all campaign metadata rows to the declared schema. Missing budgets stay null."""
    schema = schemas.CAMPAIGN_METADATA
    return schemas.cast_to_schema(raw, schema).selectExpr(*schema.names)


def get_reported_names(
    meta_raw: DataFrame, google_raw: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the platform, campaign ID, date and name of every raw ad row, including duplicates."""
    columns = ("campaign_id", "report_date", "campaign_name", *keep)
    return meta_raw.selectExpr("'meta' AS platform", *columns).unionByName(
        google_raw.selectExpr("'google' AS platform", *columns)
    )
