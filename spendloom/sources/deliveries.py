"""Daily platform deliveries: raw ad rows with their arrival date, ``landed_on``.

A delivery is all rows for one platform and ``landed_on``, named ``<platform>/<landed_on>``. Jobs
store a *receipt* (row count and checksum) for each delivery they apply. This lets them detect
out-of-order deliveries and late-arriving files for deliveries they have already processed.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.sources.tables import Tables

Receipts = Mapping[str, str]


def delivery_name() -> Column:
    return F.expr("platform || '/' || string(landed_on)")


def landed_on(name: str) -> date:
    return date.fromisoformat(name.partition("/")[2])


def get_pending_deliveries(receipts: Receipts, applied_receipts: Receipts) -> list[str]:
    """Return the names of new or changed deliveries."""
    return [
        name
        for name, receipt in receipts.items()
        if applied_receipts.get(name) != receipt
    ]


@dataclass(frozen=True)
class Deliveries:
    """Delivered rows for both platforms. Must not contain partial deliveries."""

    meta: DataFrame
    google: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "Deliveries":
        return cls(tables["meta_ads_deliveries"], tables["google_ads_deliveries"])

    def where(self, condition: str) -> "Deliveries":
        return Deliveries(self.meta.where(condition), self.google.where(condition))

    def only(self, names: Collection[str]) -> "Deliveries":
        def filter_by_name(platform: str, df: DataFrame) -> DataFrame:
            landing_dates = [
                landed_on(name) for name in names if name.startswith(f"{platform}/")
            ]
            return df.where(F.col("landed_on").isin(landing_dates))

        return Deliveries(
            filter_by_name("meta", self.meta), filter_by_name("google", self.google)
        )

    def arrivals(self) -> DataFrame:
        """Return each row's ``platform``, ``landed_on``, ``report_date``, ``campaign_id`` and hash."""
        row_hash = "xxhash64(to_json(struct(*), map('timeZone', 'UTC'))) AS hash"
        columns = ("landed_on", "report_date", "campaign_id", row_hash)
        return self.meta.selectExpr("'meta' AS platform", *columns).unionByName(
            self.google.selectExpr("'google' AS platform", *columns)
        )

    def receipts(self) -> dict[str, str]:
        """Return each delivery's row count and order-independent checksum."""
        receipt = F.expr("count(*) || ':' || sum(CAST(hash AS DECIMAL(28, 0)))")
        return dict(self.arrivals().groupBy(delivery_name()).agg(receipt).collect())
