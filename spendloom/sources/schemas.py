"""Explicit schemas for all raw tables. Nothing is inferred, so types cannot drift."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()


def _make_schema(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def _delivery_schema(extract_schema: StructType) -> StructType:
    return StructType([StructField("landed_on", DATE), *extract_schema])


# Despite its name, spend_usd in this export is denominated in `currency`.
META_ADS = _make_schema(
    report_date=DATE,
    timestamp_pst=TIMESTAMP_NTZ,
    campaign_id=INTEGER,
    campaign_name=TEXT,
    adset_id=TEXT,
    ad_id=TEXT,
    objective=TEXT,
    placement=TEXT,
    impressions=INTEGER,
    clicks=INTEGER,
    spend_usd=NUMBER,
    currency=TEXT,
    conversions=NUMBER,
    conversion_value_usd=NUMBER,
)

GOOGLE_ADS = _make_schema(
    report_date=DATE,
    timestamp_utc=TIMESTAMP,
    campaign_id=INTEGER,
    campaign_name=TEXT,
    advertising_channel_type=TEXT,
    impressions=INTEGER,
    clicks=INTEGER,
    cost_micros=INTEGER,
    conversions=NUMBER,
    conversions_value_micros=INTEGER,
)

GOOGLE_ADS_NESTED = _make_schema(
    date=DATE,
    timestamp_utc=TIMESTAMP,
    campaign=_make_schema(id=INTEGER, name=TEXT, advertising_channel_type=TEXT),
    metrics=_make_schema(
        impressions=INTEGER,
        clicks=INTEGER,
        cost_micros=INTEGER,
        conversions=NUMBER,
        conversions_value_micros=INTEGER,
    ),
)

STORE_VISITS = _make_schema(
    report_date=DATE,
    dma_code=INTEGER,
    dma_name=TEXT,
    attributed_visits=INTEGER,
    attribution_window_days=INTEGER,
)

CAMPAIGN_METADATA = _make_schema(
    campaign_id=INTEGER,
    brand=TEXT,
    product_line=TEXT,
    region=TEXT,
    campaign_start_date=DATE,
    campaign_end_date=DATE,
    budget_usd=NUMBER,
)

FX_RATES = _make_schema(currency=TEXT, usd_per_unit=NUMBER, note=TEXT)
FX_RATES_DAILY = _make_schema(rate_date=DATE, currency=TEXT, usd_per_unit=NUMBER)
DMA_REGION_MAP = _make_schema(dma_code=INTEGER, dma_name=TEXT, region=TEXT)
LANDING_LINES = _make_schema(
    file_id=INTEGER, line_no=INTEGER, feed=TEXT, file_name=TEXT, line_text=TEXT
)

RAW_SCHEMAS = {
    "meta_ads_daily": META_ADS,
    "google_ads_daily": GOOGLE_ADS,
    "store_visits": STORE_VISITS,
    "campaign_metadata": CAMPAIGN_METADATA,
    "fx_rates": FX_RATES,
    "fx_rates_daily": FX_RATES_DAILY,
    "dma_region_map": DMA_REGION_MAP,
    "meta_ads_deliveries": _delivery_schema(META_ADS),
    "google_ads_deliveries": _delivery_schema(GOOGLE_ADS),
    "landing_lines": LANDING_LINES,
}


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns whose type differs from the schema. Extra columns pass through unchanged."""
    actual_schema = df.schema
    casts = {
        field.name: df[field.name].cast(field.dataType)
        for field in schema
        if actual_schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def flatten_google(nested_df: DataFrame) -> DataFrame:
    """Flatten Google Ads export records to the raw table schema, with any extra columns first."""
    return nested_df.selectExpr(
        *(name for name in nested_df.columns if name not in GOOGLE_ADS_NESTED.names),
        "date AS report_date",
        "timestamp_utc",
        "campaign.id AS campaign_id",
        "campaign.name AS campaign_name",
        "campaign.advertising_channel_type",
        "metrics.*",
    )


def nest_google(flat_df: DataFrame) -> DataFrame:
    """Convert the flat raw table to the nested Google Ads export format."""
    metrics = ", ".join(GOOGLE_ADS_NESTED["metrics"].dataType.names)
    return flat_df.selectExpr(
        "report_date AS date",
        "timestamp_utc",
        "struct(campaign_id AS id, campaign_name AS name, advertising_channel_type) AS campaign",
        f"struct({metrics}) AS metrics",
    )
