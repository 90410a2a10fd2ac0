"""City and store sheets: reshaping, correlations and feature preparation.

Both sheets arrive in long form with their sheet order in ``row_seq``. They stay long here:
a "pivot" is one row per (city, name) with the winning value, and only the final reports
turn names into columns. Staying long avoids data-driven column names in the hot path
(statistic names hold dots, accents and spaces) and keeps every step a grouped aggregate
or an equi-join on city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The store measure that is the regression label (store revenue).
REVENUE = "Faturamento"


def store_measure_names(stores: DataFrame, n_vars: int = 3) -> list[str]:
    """Measure names of the first ``n_vars`` rows of the store sheet, in sheet order."""
    rows = stores.orderBy("row_seq").limit(n_vars).select("business_measure").collect()
    return list(dict.fromkeys(r[0] for r in rows))


def store_measure_pivot(stores: DataFrame, measures: list[str]) -> DataFrame:
    """Long pivot of the store sheet: (city, measure, value), the first value winning.

    Only the named measures count. A city with no row for a measure has no row here,
    which reads as null in the wide pivot.
    """
    return (
        stores.filter(F.col("business_measure").isin(measures))
        .groupBy("city", F.col("business_measure").alias("measure"))
        .agg(F.min_by("value", "row_seq").alias("value"))
    )


def store_cities(stores: DataFrame) -> DataFrame:
    """Cities of the store pivot: every city named on the store sheet."""
    return stores.select("city").distinct()


def city_statistic_pivot(cities: DataFrame) -> DataFrame:
    """Long pivot of the city sheet: (city, statistic, value), the last value winning.

    The last row wins even when its value is null.
    """
    return cities.groupBy("city", F.col("city_statistic").alias("statistic")).agg(
        F.max_by("value", "row_seq").alias("value")
    )


def statistic_cities(cities: DataFrame) -> DataFrame:
    """Cities of the city pivot: every city named on the city sheet."""
    return cities.select("city").distinct()


def pairwise_correlations(
    city_long: DataFrame, store_long: DataFrame, measures: list[str]
) -> DataFrame:
    """Pearson r of every statistic with every measure over the cities where both are known.

    Store values are spread into one column per measure (the list is short and fixed by
    ``n_vars``), joined to the city statistics on city, and one grouped aggregate per
    statistic computes centred sums for every measure at once. ``regr_sxx`` and friends
    skip rows where either value is null and use numerically stable updates. A constant
    series or fewer than two cities gives a null r; as merged sums keep rounding noise, a series
    counts as constant when its least and greatest values are equal.
    """
    slots = [f"m{i}" for i in range(len(measures))]
    wide = store_long.groupBy("city").agg(
        *[
            F.max(F.when(F.col("measure") == name, F.col("value"))).alias(slot)
            for name, slot in zip(measures, slots)
        ]
    )
    joined = city_long.join(wide, "city", "left")
    aggs = []
    for slot in slots:
        y, x = F.col(slot), F.col("value")
        aggs += [
            F.regr_count(y, x).alias(f"{slot}_n"),
            F.regr_sxx(y, x).alias(f"{slot}_sxx"),
            F.regr_syy(y, x).alias(f"{slot}_syy"),
            F.regr_sxy(y, x).alias(f"{slot}_sxy"),
            (F.max(F.when(y.isNotNull(), x)) > F.min(F.when(y.isNotNull(), x))).alias(f"{slot}_x_varies"),
            (F.max(F.when(x.isNotNull(), y)) > F.min(F.when(x.isNotNull(), y))).alias(f"{slot}_y_varies"),
        ]
    sums = joined.groupBy("statistic").agg(*aggs)
    cells = []
    for name, slot in zip(measures, slots):
        n, sxx, syy, sxy = (F.col(f"{slot}_{k}") for k in ["n", "sxx", "syy", "sxy"])
        r = F.when((n >= 2) & F.col(f"{slot}_x_varies") & F.col(f"{slot}_y_varies"), sxy / F.sqrt(sxx * syy))
        cells.append(
            F.struct(
                F.lit(name).alias("measure"),
                n.cast("bigint").alias("cities"),
                r.alias("r"),
            )
        )
    return sums.select("statistic", F.explode(F.array(*cells)).alias("c")).select(
        "statistic", "c.measure", "c.cities", "c.r"
    )


def correlation_matrix(pairs: DataFrame, measures: list[str]) -> DataFrame:
    """Statistics as rows and measures as columns."""
    return pairs.groupBy("statistic").pivot("measure", measures).agg(F.first("r"))


def ranked_correlations(pairs: DataFrame) -> DataFrame:
    """All pairs ranked by absolute r (six decimals), nulls last, ties by measure, statistic.

    The input holds one row per statistic and measure name, a size set by the sheets'
    vocabularies rather than by the number of cities, so one ordered window suffices.
    """
    order = [
        F.round(F.abs("r"), 6).desc_nulls_last(),
        F.col("measure").asc(),
        F.col("statistic").asc(),
    ]
    return pairs.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.concat(F.col("measure"), F.lit(" vs. "), F.col("statistic")).alias("label"),
        "statistic",
        "measure",
        "r",
    )


def strongest_statistic_per_measure(pairs: DataFrame) -> DataFrame:
    """For each measure, the statistic with the largest |r| (six decimals), ties by name."""
    known = pairs.filter(F.col("r").isNotNull())
    best = F.min_by(
        F.struct("statistic", "r"),
        F.struct((-F.round(F.abs("r"), 6)).alias("k"), F.col("statistic")),
    )
    return known.groupBy("measure").agg(best.alias("b")).select(
        "measure", "b.statistic", "b.r"
    )


def unmatched_cities(statistic_city: DataFrame, store_city: DataFrame) -> DataFrame:
    """Cities on only one of the two sheets."""
    a = statistic_city.select("city", F.lit(True).alias("in_statistics"))
    b = store_city.select("city", F.lit(True).alias("in_stores"))
    both = a.join(b, "city", "full_outer")
    return both.select(
        "city",
        F.coalesce("in_statistics", F.lit(False)).alias("in_statistics"),
        F.coalesce("in_stores", F.lit(False)).alias("in_stores"),
    ).filter(~(F.col("in_statistics") & F.col("in_stores")))


def repeated_store_blocks(stores: DataFrame, measures: list[str]) -> DataFrame:
    """(city, measure) pairs listed more than once, with the first row that wins."""
    return (
        stores.filter(F.col("business_measure").isin(measures))
        .groupBy("city", F.col("business_measure").alias("measure"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_seq").alias("kept_row_seq"),
            F.min_by("value", "row_seq").alias("kept_value"),
        )
        .filter(F.col("rows") > 1)
    )


def incomplete_features(city_long: DataFrame, n_cities: int) -> DataFrame:
    """Statistics that are absent or null for at least one of the ``n_cities`` cities."""
    known = city_long.groupBy("statistic").agg(F.count("value").alias("known"))
    return known.filter(F.col("known") < F.lit(n_cities)).select("statistic")


def complete_features(city_long: DataFrame, incomplete: DataFrame) -> DataFrame:
    """The (city, statistic, value) rows of statistics known for every city."""
    return city_long.join(incomplete, "statistic", "left_anti").select(
        "city", "statistic", "value"
    )


def mean_normalize(features: DataFrame) -> DataFrame:
    """``(x - mean) / (max - min)`` per statistic; null for a constant statistic."""
    stats = features.groupBy("statistic").agg(
        F.avg("value").alias("mean"), F.max("value").alias("hi"), F.min("value").alias("lo")
    )
    joined = features.join(stats, "statistic")
    span = F.col("hi") - F.col("lo")
    value = F.when(span != 0, (F.col("value") - F.col("mean")) / span)
    return joined.select("city", "statistic", value.alias("value"))


def city_features(normalized: DataFrame) -> DataFrame:
    """Each city's non-null normalised statistics as one array, ordered by name.

    Statistics whose normalised values are null (constant ones) are left out; every row
    then has the same features in the same (code point) order.
    """
    return (
        normalized.filter(F.col("value").isNotNull())
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(F.struct("statistic", "value"))).alias("pairs"))
        .select("city", F.col("pairs.value").alias("features"))
    )


def training_table(
    normalized: DataFrame, store_long: DataFrame, label: str = REVENUE
) -> DataFrame:
    """``city_features`` of every city with a known revenue, its label."""
    labels = store_long.filter(
        (F.col("measure") == label) & F.col("value").isNotNull()
    ).select("city", F.col("value").alias("label"))
    return city_features(normalized).join(labels, "city").select("city", "features", "label")


def feature_names(normalized: DataFrame) -> list[str]:
    """Names of the features in ``training_table`` order."""
    rows = normalized.filter(F.col("value").isNotNull()).select("statistic").distinct().collect()
    return sorted(r[0] for r in rows)
