"""Explicit schemas of every input table and of the common sales table.

Inputs are always read with these schemas, never inferred, so a drifting file fails loudly
instead of silently changing a type, and the Parquet reader can prune to the columns a job
actually uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APPLE_FEED = _struct(
    ("vendor_identifier", StringType()),
    ("units", DoubleType()),
    ("customer_price", DoubleType()),
    ("royalty_price", DoubleType()),
    ("download_date", TimestampNTZType()),
    ("customer_currency", StringType()),
    ("country_code", StringType()),
    ("product_type_identifier", StringType()),
    ("asset_content_flavor", StringType()),
    ("provider", StringType()),
    ("title_in_report", StringType()),
    ("report_file", StringType()),
    ("report_row", LongType()),
)

CABLE_FEED = _struct(
    ("vendor_identifier", StringType()),
    ("units", DoubleType()),
    ("customer_price", DoubleType()),
    ("royalty_price", DoubleType()),
    ("download_date", DateType()),
    ("customer_currency", StringType()),
    ("country_code", StringType()),
    ("product_type_identifier", StringType()),
    ("asset_content_flavor", StringType()),
    ("provider", StringType()),
    ("title_in_report", StringType()),
    ("report_file", StringType()),
    ("report_row", LongType()),
)

GOOGLE_FEED = _struct(
    ("vendor_upc", LongType()),
    ("resolution", StringType()),
    ("retail_price_usd", DoubleType()),
    ("purchase_location", StringType()),
    ("transaction_type", StringType()),
    ("transaction_date", TimestampNTZType()),
    ("country", StringType()),
    ("final_partner_earnings_usd", DoubleType()),
    ("report_file", StringType()),
    ("report_row", LongType()),
)

TITLE_CONTRACTS = _struct(
    ("vendor_identifier", StringType()),
    ("region", StringType()),
    ("title", StringType()),
    ("rights_holder", StringType()),
    ("regime", StringType()),
    ("commission", DoubleType()),
    ("fiscal_start", DateType()),
    ("end_date", DateType()),
    ("tax_withholding", DoubleType()),
    ("now_tax", DoubleType()),
)

RECOUP_COSTS = _struct(
    ("entry_date", DateType()),
    ("vendor_identifier", StringType()),
    ("title", StringType()),
    ("rights_holder", StringType()),
    ("region", StringType()),
    ("encoding_usd", DoubleType()),
    ("media_usd", DoubleType()),
)

COUNTRY_REGIONS = _struct(("country_code", StringType()), ("region", StringType()))

CURRENCY_RATES = _struct(
    ("month", DateType()),
    ("customer_currency", StringType()),
    ("exchange_rate", DoubleType()),
)

TAX_REGIMES = _struct(
    ("regime", StringType()),
    ("year", IntegerType()),
    ("brasil", DoubleType()),
    ("offshore", DoubleType()),
)

CITY_STATISTICS = _struct(
    ("row_seq", LongType()),
    ("city", StringType()),
    ("city_statistic", StringType()),
    ("source", StringType()),
    ("value", DoubleType()),
)

STORE_MEASURES = _struct(
    ("row_seq", LongType()),
    ("city", StringType()),
    ("business_measure", StringType()),
    ("value", DoubleType()),
)

INPUTS: dict[str, StructType] = {
    "apple_feed": APPLE_FEED,
    "cable_feed": CABLE_FEED,
    "google_feed": GOOGLE_FEED,
    "title_contracts": TITLE_CONTRACTS,
    "recoup_costs": RECOUP_COSTS,
    "country_regions": COUNTRY_REGIONS,
    "currency_rates": CURRENCY_RATES,
    "tax_regimes": TAX_REGIMES,
    "city_statistics": CITY_STATISTICS,
    "store_measures": STORE_MEASURES,
}

# The common sales table every feed is conformed to, plus the feed name and the
# position of the line in its delivered report file.
SALE_COLUMNS = [
    "vendor_id",
    "units",
    "customer_price",
    "royalty_price",
    "sale_date",
    "currency",
    "country_code",
    "product_type",
    "flavor",
    "provider",
    "report_file",
    "report_row",
]

SALES = _struct(
    ("feed", StringType()),
    ("vendor_id", StringType()),
    ("units", DoubleType()),
    ("customer_price", DoubleType()),
    ("royalty_price", DoubleType()),
    ("sale_date", TimestampNTZType()),
    ("currency", StringType()),
    ("country_code", StringType()),
    ("product_type", StringType()),
    ("flavor", StringType()),
    ("provider", StringType()),
    ("report_file", StringType()),
    ("report_row", LongType()),
)
