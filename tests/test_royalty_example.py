"""The worked royalty example: two films, one holder, a clawback and a missing MXN rate."""

import datetime as dt

import pytest

from marquee.plans import royalty
from tests.tables import write_tables

D = dt.date
T = dt.datetime


def _apple(vendor, when, provider, ptype, units, price, royalty_price, currency="USD", row=1):
    return (vendor, float(units), float(price), float(royalty_price) if royalty_price is not None
            else None, when, currency, "BR", ptype, "HD", provider, "Film", "apple/2016-06/r.xlsx",
            row)


@pytest.fixture(scope="module")
def folder(spark):
    apple = [
        _apple("V1", T(2016, 1, 5), "APPLE", "D", 10, 15, 10, row=1),
        _apple("V1", T(2016, 2, 20), "Google Play", None, 1, 15, 10, row=2),
        _apple("V1", T(2016, 3, 3), "OTHER", "D", 4, 15, 10, row=3),
        _apple("V1", T(2016, 4, 9), "APPLE", "M", 10, 15, 10, row=4),
        _apple("V1", T(2016, 5, 31), "YouTube", "M", 1, 75, 50, row=5),
        _apple("V1", T(2016, 6, 1), "APPLE", "D", 1, 15, 10, row=6),
        _apple("V1", T(2016, 1, 7), "APPLE", "D", 1, 15, 0, row=7),
        _apple("V1", T(2012, 12, 31), "APPLE", "D", 1, 15, 10, row=8),
        _apple("V9", T(2016, 1, 9), "APPLE", "D", 1, 15, 10, row=9),
    ]
    cable = [("V1", 100.0, 12.0, 8.0, D(2016, 2, 10), "BRL", "BR", "D", "HD", "NET NOW", "Film",
              "cable/2016-02/c.xlsx", 1)]
    titles = [
        (v, "LATAM", t, "H", "R1", 0.25, D(2016, 1, 15), D(2016, 5, 10), None, None)
        for v, t in [("V1", "Film A"), ("V2", "Film B")]
    ]
    rates = []
    for month in range(1, 7):
        first = D(2016, month, 1)
        rates += [(first, "USD", 1.0), (first, "BRL", 0.25)]
        if month != 4:
            rates.append((first, "MXN", 0.05))
    costs = [
        (D(2016, 1, 20), "V1", "Film A", "H", "LATAM", -70.0, -30.0),
        (D(2016, 2, 1), "V1", "Film A", "H", "LATAM", 0.0, 0.0),
        (D(2016, 3, 2), "V1", "Film A", "H", "LATAM", -50.0, -10.0),
        (D(2016, 5, 4), "V1", "Film A", "H", "LATAM", -25.0, None),
    ]
    return write_tables(spark, {
        "apple_feed": apple,
        "cable_feed": cable,
        "title_contracts": titles,
        "country_regions": [("BR", "LATAM")],
        "tax_regimes": [("R1", 2016, 0.10, 0.20)],
        "currency_rates": rates,
        "recoup_costs": costs,
    })


def test_split(spark, folder):
    rows = royalty.royalty_split(spark, folder).collect()
    got = sorted((r["sale_date"], r["provider"], r["net_revenue"], r["tax"], r["fee"],
                  r["royalty"]) for r in rows)
    assert [(g[1], g[2], g[3], g[4], g[5]) for g in got] == [
        ("APPLE", 100.0, 20.0, 20.0, 60.0),
        ("NET NOW", 200.0, pytest.approx(20.0), pytest.approx(45.0), pytest.approx(135.0)),
        ("Google Play", 10.0, 2.0, 2.0, 6.0),
        ("OTHER", 40.0, None, None, None),
        ("APPLE", 100.0, 20.0, 20.0, 60.0),
        ("YouTube", 50.0, 10.0, 10.0, 30.0),
    ]


def test_ledger(spark, folder):
    rows = sorted(royalty.payment_owed(spark, folder).collect(), key=lambda r: r["month"])
    assert [r["title"] for r in rows] == ["Film A"] * 5
    table = [(r["recoupable"], r["royalty"], r["balance"], r["positive"], r["payment_owed"])
             for r in rows]
    expected = [(-100, 60, -40, 0, 0), (0, 141, 101, 101, 101), (-60, 0, 41, 41, -60),
                (0, 60, 101, 101, 60), (0, 30, 131, 131, 30)]
    for got, want in zip(table, expected):
        assert got == pytest.approx(want)
    assert sum(r["payment_owed"] for r in rows) == pytest.approx(rows[-1]["positive"])


def test_balance_report_drops_month_without_rate(spark, folder):
    rows = sorted(royalty.royalty_statements(spark, folder).collect(), key=lambda r: r["month"])
    assert [r["month"].month for r in rows] == [1, 2, 3, 5]
    brl = [r["payment_owed_brl"] for r in rows]
    mxn = [r["payment_owed_mxn"] for r in rows]
    assert brl == pytest.approx([0, 404, -240, 120])
    assert mxn == pytest.approx([0, 2020, -1200, 600])


def test_reports_and_audits(spark, folder):
    accrual = royalty.accrual_report(spark, folder).collect()
    assert len(accrual) == 5
    assert sum(r["royalty"] or 0 for r in accrual) == pytest.approx(285)
    recoup = sorted(royalty.recoupable_report(spark, folder).collect(), key=lambda r: r["month"])
    assert [(r["encoding"], r["media"], r["recoupable"]) for r in recoup] == [
        (-70, -30, -100), (-50, -10, -60), (-25, None, None)]
    assert [r["vendor_id"] for r in royalty.sales_without_metadata(spark, folder).collect()] == [
        "V9"]
    assert [r["vendor_id"] for r in royalty.titles_without_sales(spark, folder).collect()] == [
        "V2"]
    totals = sorted(royalty.title_running_totals(spark, folder).collect(),
                    key=lambda r: r["month"])
    assert [r["unit_balance"] for r in totals] == [10, 111, 115, 125, 126]
    assert [r["revenue_balance"] for r in totals] == pytest.approx([100, 310, 350, 450, 500])


def test_dropped_sales_reasons(spark, folder):
    dropped = {r["report_row"]: r["reason"] for r in
               royalty.dropped_sales_audit(spark, folder).collect() if r["feed"] == "apple"}
    assert dropped == {6: "no_contract", 9: "no_contract"}


def test_undated_cost_fails_before_writing(spark, folder):
    bad = write_tables(spark, {"recoup_costs": [(None, "V1", "Film A", "H", "LATAM", -1.0, -1.0)]})
    with pytest.raises(ValueError, match="null entry_date"):
        royalty.run_royalty_statements(spark, bad, f"{bad}/out")
    with pytest.raises(Exception, match="null entry_date"):
        royalty.recoupable_costs(spark, bad).collect()
