"""Differences between two reports, and the latest-rate join, against plain loops."""

import datetime as dt
from collections import Counter

from marquee.operators import enrich, reports
from marquee.plans import royalty

KEY = ["title", "brl"]
SCHEMA = "title string, brl double, owed double, balance double"


def changes(spark, old, new):
    found = reports.report_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), KEY)
    return Counter({tuple(row)[:1] + tuple(row)[2:]: row.copies for row in found.collect()})


def test_changed_rows_leave_and_enter(spark):
    same, tiny = ("a", 1.0, 5.0, None), ("a", 1.0, 5.0 + 1e-9, None)
    assert not changes(spark, [same], [tiny])
    assert changes(spark, [same], [("a", 1.0, 6.0, None)]) == {("removed", *same): 1, ("added", "a", 1.0, 6.0, None): 1}
    assert changes(spark, [same], [("a", 1.0, 5.0, 0.0)]) == {("removed", *same): 1, ("added", "a", 1.0, 5.0, 0.0): 1}


def test_repeats_and_null_keys_count(spark):
    row, unknown = ("a", 1.0, 5.0, 1.0), ("b", None, None, None)
    assert changes(spark, [row] * 3, [row]) == {("removed", *row): 2}
    assert changes(spark, [row], [row] * 3 + [unknown] * 2) == {("added", *row): 2, ("added", *unknown): 2}
    assert not changes(spark, [unknown], [unknown])


def test_changes_turn_the_old_balance_report_into_the_new(spark, sf001):
    key = ["region", "rights_holder", "title", "month", "brl", "mxn"]
    old, new = (royalty.RoyaltyPipeline(spark, sf001, before).balance_report for before in ("2018-07-01", None))

    def bag(report) -> Counter:
        return Counter((*[row[k] for k in key], round(row.payment_owed, 4), round(row.balance, 4)) for row in report.collect())

    found = royalty.royalty_run_changes(spark, sf001)
    assert found.columns == ["change", "copies", *new.columns]
    result = bag(old)
    for row in found.collect():
        result[(*[row[k] for k in key], round(row.payment_owed, 4), round(row.balance, 4))] += row.copies * (1 if row.change == "added" else -1)
    assert +result == bag(new) and min(result.values()) == 0 and found.count() > 0


def test_latest_rate_of_the_month_or_before(spark):
    day = dt.date
    rates = [
        (day(2014, 1, 1), "BRL", 0.5), (day(2014, 3, 15), "BRL", 0.4), (day(2014, 3, 15), "BRL", 0.45), (day(2014, 3, 2), "BRL", 9.0),
        (day(2014, 6, 1), "BRL", None), (day(2014, 8, 31), "BRL", 0.3), (day(2014, 5, 1), "MXN", 0.1),
    ]
    sales = [(currency, day(2014, month, 1)) for currency in ("BRL", "MXN", "COP", None) for month in range(1, 13)] * 2
    table = spark.createDataFrame(rates, "month date, customer_currency string, exchange_rate double")
    got = enrich.attach_latest_fx(spark.createDataFrame(sales, "currency string, month date"), table).collect()
    expected = []
    for currency, month in sales:
        following = day(month.year + month.month // 12, month.month % 12 + 1, 1)
        known = [(date, rate) for date, code, rate in rates if code == currency and rate is not None and date < following]
        date, rate = max(known, default=(None, None))
        expected.append((currency, month, rate, date, None if date is None else month.month - date.month))
    assert Counter(map(tuple, got)) == Counter(expected)
