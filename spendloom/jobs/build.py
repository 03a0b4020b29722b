"""Materialise the star schema, laid out for dashboards that filter by date and campaign."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts
from spendloom.operators.joins import fits_broadcast
from spendloom.plans.marts import FACT_KEY, build_wide_table, with_fact_key
from spendloom.plans.star import Star
from spendloom.sources.tables import Tables
from spendloom.storage.concurrency import run_concurrently
from spendloom.storage.layout import Table
from spendloom.storage.warehouse import Run, TableSet

CAMPAIGN_DIM = Table("marts", "dim_campaign", cluster_by=("campaign_id",))
AD_FACT = Table(
    "marts",
    "fct_ad_performance_daily",
    "date_day",
    ("platform", "campaign_id"),
    packed=True,
)
VISIT_FACT = Table(
    "marts", "fct_store_visits_daily", "date_day", ("dma_code",), packed=True
)
WIDE_MART = replace(AD_FACT, name="mart_campaign_performance")
MARTS = (CAMPAIGN_DIM, AD_FACT, VISIT_FACT, WIDE_MART)

# Each mart's entity key column and control total column.
_CONTROL_COLUMNS = {
    CAMPAIGN_DIM: ("campaign_id", "budget_usd"),
    AD_FACT: ("campaign_id", "spend_usd"),
    VISIT_FACT: ("dma_code", "attributed_visits"),
    WIDE_MART: ("campaign_id", "spend_usd"),
}


def build_marts(run: Run, raw: Tables, in_order: bool = False) -> None:
    """Write the run's four marts, skipping those completed by an earlier attempt.

    The wide table is built from the stored fact and dimension tables. Independent marts are
    written concurrently, or sequentially if ``in_order`` is set.
    """
    star = Star(raw, rebuild=True)

    def store_dimension() -> None:
        run.store(CAMPAIGN_DIM, star.dimension)

    def store_ad_fact() -> None:
        # Add the key after the shuffle: it does not compress and would double the shuffle size.
        repartitioned_df = AD_FACT.gathered(star.ad_fact.drop(FACT_KEY))
        run.store(replace(AD_FACT, gather_days=False), with_fact_key(repartitioned_df))

    def store_visit_fact() -> None:
        run.store(VISIT_FACT, star.visit_fact)

    def store_ad_tables() -> None:
        run_concurrently(run.spark, [store_ad_fact, store_dimension])
        store_wide_table(run)

    with run.step("build"):
        if in_order:
            for store in (
                store_dimension,
                store_ad_fact,
                store_visit_fact,
                partial(store_wide_table, run),
            ):
                store()
        else:
            run_concurrently(run.spark, [store_ad_tables, store_visit_fact])


def store_wide_table(run: Run) -> None:
    """Join and store the run's fact and dimension; broadcast a small dimension to avoid shuffles."""
    dimension_df = run[CAMPAIGN_DIM.name]
    can_broadcast = fits_broadcast(dimension_df)
    wide_df = build_wide_table(run[AD_FACT.name], dimension_df, can_broadcast)
    run.store(replace(WIDE_MART, gather_days=not can_broadcast), wide_df)


def daily_control_totals(tables: Tables) -> DataFrame:
    """Return each stored mart's daily row count, distinct entity count and control total."""

    def select_control_columns(table: Table) -> DataFrame:
        entity_col, amount_col = _CONTROL_COLUMNS[table]
        return tables[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"date({table.day_column or 'NULL'}) AS date_day",
            f"{entity_col} AS entity",
            f"double({amount_col}) AS amount",
        )

    return (
        reduce(DataFrame.unionByName, map(select_control_columns, MARTS))
        .groupBy("table_name", "date_day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT entity) AS entities"),
            sum_amounts("amount").alias("total"),
        )
    )


def get_build_progress(tables: TableSet) -> DataFrame:
    """Return each completed mart's successful attempt, row count and control total, in build order."""
    step_dfs = (
        tables[table.name].select(
            F.lit(step_no).alias("step_no"),
            F.lit(table.name).alias("table_name"),
            F.lit(tables.versions[table.name].attempt).alias("finished_in_attempt"),
            F.expr("count(*) AS row_count"),
            sum_amounts(_CONTROL_COLUMNS[table][1]).alias("total"),
        )
        for step_no, table in enumerate(MARTS, start=1)
        if table.name in tables
    )
    return reduce(DataFrame.unionByName, step_dfs)
