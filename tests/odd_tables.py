"""Small raw tables that cover edge cases: nulls, duplicates, ties and extreme values.

All rows are synthetic. Columns have low cardinality so that values collide often.
"""

from datetime import UTC, date, datetime, time, timedelta
from random import Random

from tests.odd_lines import generate_fuzzed_lines

# Six weeks spanning a month boundary and the start of daylight saving time.
FIRST_DAY = date(2025, 2, 12)
DAYS = [FIRST_DAY + timedelta(days=offset) for offset in range(43)]

FREQUENT_CAMPAIGNS = [1, 2, 3, 4, None, 2**63 - 1]
RARE_CAMPAIGNS = [0, -7, 5, 6, 7, 8]
NAMES = [
    "Spring",
    "spring ",
    " SPRING",
    "Été",
    "E\u0301te\u0301",
    "\uff5e",
    "😀",
    'a,"b"\\',
    "",
]
AMOUNTS = [
    0.0,
    0.005,
    0.1,
    0.2,
    1.005,
    1.5,
    2.675,
    19.99,
    33.333333,
    12345678.125,
    -0.005,
    -40.5,
]
MICROS = [0, 4999, 5000, 2675000, 1005000, 19990000, 10**13 + 5000, -5000, -1234567]
COUNTS = [0, 1, 2, 2, 50, 3 * 10**9, -1]
CONVERSIONS = [0.0, 0.1, 0.2, 0.333333, 1.0, 2.5, 7.0, -0.3]


class _RowGenerator(Random):
    def pick(self, values, nulls: float = 0.08):
        return None if self.random() < nulls else self.choice(values)

    def name(self, campaign_id: int | None) -> str | None:
        campaign_names = [f"Campaign {campaign_id}", f"Campaign {campaign_id} v2"]
        return self.pick(NAMES if campaign_id in (1, 5, 6) else campaign_names)

    def meta_row(self, day: date | None, campaign_id: int | None) -> dict:
        time_of_day = self.pick(
            [time(0), time(15, 59, 59), time(16), time(17), time(23, 59, 59, 999999)]
        )
        return {
            "report_date": day,
            "timestamp_pst": time_of_day
            and datetime.combine(day or FIRST_DAY, time_of_day),
            "campaign_id": campaign_id,
            "campaign_name": self.name(campaign_id),
            "adset_id": self.pick(["set"]),
            "ad_id": self.pick(["a", "a", "A", "a ", "b", ""]),
            "objective": self.pick(["sales", "Sales", "été"]),
            "placement": self.pick(["feed", "Feed", " feed", ""]),
            "impressions": self.pick(COUNTS),
            "clicks": self.pick(COUNTS),
            "spend_usd": self.pick(AMOUNTS),
            "currency": self.pick(["USD", "cad", "GBP", "GBP ", "JPY", "XXX", ""]),
            "conversions": self.pick(CONVERSIONS),
            "conversion_value_usd": self.pick(AMOUNTS),
        }

    def google_row(self, day: date | None, campaign_id: int | None) -> dict:
        return {
            "report_date": day,
            "timestamp_utc": self.pick(
                [datetime.combine(day or FIRST_DAY, time(23, 30), UTC)]
            ),
            "campaign_id": campaign_id,
            "campaign_name": self.name(campaign_id),
            "advertising_channel_type": self.pick(["SEARCH", "Search", "VIDEO"]),
            "impressions": self.pick(COUNTS),
            "clicks": self.pick(COUNTS),
            "cost_micros": self.pick(MICROS),
            "conversions": self.pick(
                CONVERSIONS, nulls=1 if campaign_id == 4 else 0.08
            ),
            "conversions_value_micros": self.pick(MICROS),
        }

    def visit_row(self, day: date | None, dma_code: int | None) -> dict:
        return {
            "report_date": day,
            "dma_code": dma_code,
            "dma_name": self.pick([f"Market {dma_code}", f"MARKET {dma_code}"]),
            "attributed_visits": self.pick([0, 3, 3, 10, 250, -4]),
            "attribution_window_days": self.pick([7, 7, 7, 14, 28, 1]),
        }

    def sheet_row(self, _: date | None, campaign_id: int | None) -> dict:
        return {
            "campaign_id": campaign_id,
            "brand": self.pick(["Alder", "alder", "Birch "]),
            "product_line": self.pick(["Garden", "Tools"]),
            "region": self.pick(
                ["National", "National", "East", "West", "Central", "east"]
            ),
            "campaign_start_date": self.pick(DAYS[:25], nulls=0.15),
            "campaign_end_date": self.pick([*DAYS[15:], date.max], nulls=0.15),
            "budget_usd": self.pick([0.0, 0.3, 99.995, 5000.0, 2e8, -1.0], nulls=0.25),
        }

    def rows(self, make_row, keys) -> list[dict]:
        """Generate shuffled rows: one per key, plus random duplicates that differ in at most one column."""
        records = []
        for key in keys:
            records.append(make_row(*key))
            while self.random() < 0.4:
                column, value = self.choice(list(make_row(*key).items()))
                records.append({**records[-1], column: value})
        self.shuffle(records)
        return records

    def keys(self, days: list[date], frequent_ids: list, rare_ids: list) -> list[tuple]:
        probabilities = {
            **dict.fromkeys(frequent_ids, 0.9),
            **dict.fromkeys(rare_ids, 0.12),
        }
        pairs = [(day, key) for day in (*days, None) for key in probabilities]
        return [(day, key) for day, key in pairs if self.random() < probabilities[key]]

    def deliveries(self, make_row) -> list[dict]:
        records = []
        for landed_on in (DAYS[-1] + timedelta(days=offset) for offset in (1, 2, 4)):
            days = [
                landed_on - timedelta(days=lag_days)
                for lag_days in (-1, 0, 1, 3, 7, 8, 30)
            ]
            rows = self.rows(
                make_row, self.keys(days, [1, 2, None], [*RARE_CAMPAIGNS, 99])
            )
            records += [{"landed_on": landed_on, **row} for row in rows]
        return records


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    generator = _RowGenerator(seed)
    ad_days = [day for day in DAYS if day != DAYS[9]]
    metadata_keys = [
        (None, campaign_id)
        for campaign_id in (1, 1, 2, 3, 3, 0, -7, 5, 6, 2**63 - 1, None, 42)
    ]
    regions = {
        10: "East",
        11: "East",
        12: "West",
        13: "Central",
        14: "West",
        19: "West",
    }
    rates = {"USD": 1.0, "CAD": 0.73, "GBP": 1.29, "JPY": 0.006667, "cad": 5.0}
    return {
        "meta_ads_daily": [
            row
            for _ in range(2)
            for row in generator.rows(
                generator.meta_row,
                generator.keys(ad_days, FREQUENT_CAMPAIGNS, RARE_CAMPAIGNS),
            )
        ],
        "google_ads_daily": generator.rows(
            generator.google_row,
            generator.keys(ad_days, FREQUENT_CAMPAIGNS, RARE_CAMPAIGNS),
        ),
        "meta_ads_deliveries": generator.deliveries(generator.meta_row),
        "google_ads_deliveries": generator.deliveries(generator.google_row),
        "campaign_metadata": generator.rows(generator.sheet_row, metadata_keys),
        "store_visits": generator.rows(
            generator.visit_row,
            generator.keys(DAYS[6:], [10, 11, 12, 13, 77], [14, None]),
        ),
        "dma_region_map": [
            {"dma_code": code, "dma_name": f"Market {code}", "region": region}
            for code, region in regions.items()
        ],
        "fx_rates": [
            {"currency": currency, "usd_per_unit": rate, "note": ""}
            for currency, rate in rates.items()
        ],
        "fx_rates_daily": [
            {
                "rate_date": day,
                "currency": currency,
                "usd_per_unit": generator.pick([0.7, 1.234567]),
            }
            for day in (*DAYS[3:12], *DAYS[25::3])
            for currency in ("CAD", "XXX")
        ],
        "landing_lines": generate_fuzzed_lines(seed),
    }
