"""Default data and validation for the two seed lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.schemas import DMA_REGION_MAP, FX_RATES

SEED_KEYS = {"fx_rates": "currency", "dma_region_map": "dma_code"}

# Default fixed exchange rates, in US dollars per unit of each currency.
USD_PER_UNIT = {"USD": 1.00, "CAD": 0.73, "GBP": 1.27}

# Default mapping of sales regions to designated market areas (DMA code and name).
MARKETS_BY_REGION = {
    "East": {
        501: "New York",
        504: "Philadelphia",
        505: "Detroit",
        506: "Boston",
        511: "Washington DC",
        524: "Atlanta",
        528: "Miami-Ft. Lauderdale",
        539: "Tampa-St. Petersburg",
        602: "Chicago",
    },
    "West": {
        618: "Houston",
        623: "Dallas-Ft. Worth",
        753: "Phoenix",
        803: "Los Angeles",
        807: "San Francisco-Oakland-San Jose",
        819: "Seattle-Tacoma",
    },
}


def build_default_seeds(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the default seed tables, used when none are provided."""
    rates = [
        (currency, rate, "default fixed rate")
        for currency, rate in USD_PER_UNIT.items()
    ]
    markets = [
        (code, name, region)
        for region, dma_names in MARKETS_BY_REGION.items()
        for code, name in dma_names.items()
    ]
    return {
        "fx_rates": spark.createDataFrame(rates, FX_RATES),
        "dma_region_map": spark.createDataFrame(markets, DMA_REGION_MAP),
    }


def validate_seed(name: str, df: DataFrame) -> None:
    """Raise ValueError if a seed has nulls or duplicate keys. Duplicates would fan out joins."""
    key = SEED_KEYS[name]
    no_nulls = " AND ".join(f"{column} IS NOT NULL" for column in df.columns)
    key_checks_df = df.groupBy(key).agg(
        F.expr(f"count(*) = 1 AND every({no_nulls}) AS sound")
    )
    invalid_keys = [row[key] for row in key_checks_df.where("NOT sound").take(5)]
    if invalid_keys:
        raise ValueError(
            f"{name} has repeated or incomplete rows, as for {key} in {invalid_keys}"
        )
