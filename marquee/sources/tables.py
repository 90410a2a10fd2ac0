"""Typed readers for the input tables.

Each table lives as ``<folder>/<name>.parquet`` (a file or a folder of part files). Reading
with a declared schema keeps types stable and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The three raw storefront feeds."""

    apple: DataFrame
    cable: DataFrame
    google: DataFrame


@dataclass(frozen=True)
class Lookups:
    """Contracts, lookups and costs that price and charge the sales."""

    titles: DataFrame
    regions: DataFrame
    rates: DataFrame
    tax: DataFrame
    costs: DataFrame


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(
        apple=read_table(spark, folder, "apple_feed"),
        cable=read_table(spark, folder, "cable_feed"),
        google=read_table(spark, folder, "google_feed"),
    )


def read_lookups(spark: SparkSession, folder: str) -> Lookups:
    return Lookups(
        titles=read_table(spark, folder, "title_contracts"),
        regions=read_table(spark, folder, "country_regions"),
        rates=read_table(spark, folder, "currency_rates"),
        tax=read_table(spark, folder, "tax_regimes"),
        costs=read_table(spark, folder, "recoup_costs"),
    )


@dataclass(frozen=True)
class MarketSheets:
    """The two long market sheets, in sheet order by ``row_seq``."""

    cities: DataFrame
    stores: DataFrame


def read_market(spark: SparkSession, folder: str) -> MarketSheets:
    return MarketSheets(
        cities=read_table(spark, folder, "city_statistics"),
        stores=read_table(spark, folder, "store_measures"),
    )
