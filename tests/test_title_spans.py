"""Estimated numbers of titles against exact ones, for every span of months."""

from marquee.plans import royalty


def test_every_span_is_within_five_percent(spark, sf01):
    sold = {}
    for row in royalty.sale_periods(spark, sf01).select("month", "vendor_id").distinct().collect():
        sold.setdefault(row.month, set()).add(row.vendor_id)
    months, expected = sorted(sold), {}
    for at, first in enumerate(months):
        titles = set()
        for last in months[at:]:
            titles |= sold[last]
            expected[first, last] = len(titles)
    got = {(row.first_month, row.last_month): row.titles for row in royalty.distinct_titles_by_span(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[span] - titles) <= 0.05 * titles for span, titles in expected.items())
    assert max(expected.values()) > 100
