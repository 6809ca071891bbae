"""Sales reports on rows written out by hand, and the price index against a plain least-squares fit."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import numpy as np
import pytest

from tests.helpers import as_bag
from tests.tables import write_sales
from tidewater.operators.cleaning import fill_from_peers, standardize_date
from tidewater.operators.duplicates import delete_duplicates
from tidewater.plans import sales
from tidewater.plans import sales_reports as reports


def test_prices_by_city_and_quarter(spark, scratch):
    at = lambda city, when, price: {"property_address": f"1 MAIN ST,{city}", "sale_date": when, "sale_price": price}
    write_sales(
        spark,
        scratch,
        [
            at(" York", "2015-01-05", 100),
            at("UNIT 4, YORK ", "2015-03-31 00:00:00", 300),
            at("york", "April 1, 2015", 300),
            at("york", "2015-12-01", 10),
            at("york", "2015-12-01", 0),
            at("york", "2015-12-01", None),
            at("york", "unknown", 8),
            at(" ", "2015-01-01", 1),
            at(" ", "2015-01-02", 2),
            at(" ", "2015-01-03", 9),
            # one sale entered twice
            at("Hull", "2015-05-05", 7) | {"legal_reference": "x"},
            at("Hull", "2015-05-05", 7) | {"legal_reference": "x"},
        ],
    )
    found = reports.sale_prices_by_city_quarter(spark, scratch)
    assert found.dtypes[2:] == [("number_of_sales", "bigint"), ("median_price", "double"), ("change_percentage", "double")]
    assert as_bag(found.collect()) == as_bag(
        [
            ("YORK", date(2015, 1, 1), 2, 200.0, None),
            ("YORK", date(2015, 4, 1), 1, 300.0, 50.0),
            ("YORK", date(2015, 10, 1), 1, 10.0, None),
            ("YORK", None, 1, 8.0, None),
            (None, date(2015, 1, 1), 3, 2.0, None),
            ("HULL", date(2015, 4, 1), 1, 7.0, None),
        ]
    )


def random_sales(count: int) -> list[dict]:
    rng = random.Random(4)
    return [
        {
            "parcel_id": rng.choice(["a", "b", "c", "d", None]),
            "property_address": rng.choice(["1 ELM ST, YORK", " 1 elm st , YORK", "2 ELM ST, YORK", "NO CITY", None]),
            "sale_date": f"201{rng.randrange(3, 5)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}",
            "sale_price": rng.choice([0, None, *range(50, 250, 7)]),
        }
        for _ in range(count)
    ]


def plain_index(rows: list[dict]) -> dict[date, tuple[int, float | None]]:
    homes: dict[tuple, set] = {}
    for r in rows:
        street, comma, _ = (r["property_address"] or "").partition(",")
        if r["parcel_id"] and comma and r["sale_price"]:
            homes.setdefault((r["parcel_id"], street.strip().lower()), set()).add((r["sale_date"], r["sale_price"]))
    quarter = lambda text: date(int(text[:4]), (int(text[5:7]) - 1) // 3 * 3 + 1, 1)
    pairs = []
    for found in map(sorted, homes.values()):
        for (d, p), (e, q) in zip(found, found[1:]):
            if quarter(d) != quarter(e):
                pairs.append((quarter(d), quarter(e), math.log(q / p)))
    names = sorted({x for a, b, _ in pairs for x in (a, b)})
    linked = {names[0]}
    for _ in names:
        linked |= {x for a, b, _ in pairs if {a, b} & linked for x in (a, b)}
    matrix = np.zeros((len(pairs), len(names)))
    for n, (a, b, _) in enumerate(pairs):
        matrix[n, names.index(b)], matrix[n, names.index(a)] = 1, -1
    levels = np.linalg.lstsq(matrix[:, 1:], [g for *_, g in pairs], rcond=None)[0]
    return {
        x: (sum(x in p[:2] for p in pairs), 100 * math.exp([0, *levels][n]) if x in linked else None) for n, x in enumerate(names)
    }


@pytest.mark.parametrize("extra", [[], [{"parcel_id": "z", "property_address": "9 OAK, YORK", "sale_date": f"{y}-01-01", "sale_price": 9} for y in (1990, 1991)]])
def test_price_index_equals_a_plain_fit(spark, scratch, extra):
    # the extra pair is older than all others and linked with none of them
    rows = random_sales(150) + extra
    # a sale entered twice changes nothing
    write_sales(spark, scratch, rows + rows[:40])
    found = {r.quarter: (r.number_of_pairs, r.price_index) for r in reports.repeat_sale_price_index(spark, scratch).collect()}
    expected = plain_index(rows)
    assert {q: n for q, (n, _) in found.items()} == {q: n for q, (n, _) in expected.items()}
    for q, (_, level) in expected.items():
        assert found[q][1] == (pytest.approx(level) if level is not None else None)
    assert sum(level is None for _, level in found.values()) == (len(found) - 2 if extra else 0)


def test_repeated_sales_are_linked_without_a_join(spark, scratch):
    sale = lambda when, price: {"property_address": "1 ELM, YORK", "sale_date": when, "sale_price": price}
    # several sales of one day, one of them entered twice
    write_sales(spark, scratch, [sale("2015-01-05", p) for p in (8, 2, 4, 4)] + [sale("2015-07-01", p) for p in (40, 16)])
    pairs = reports.repeat_sales(reports.current_sales(spark, scratch))
    assert [tuple(r) for r in pairs.collect()] == [(date(2015, 1, 1), date(2015, 7, 1), pytest.approx(math.log(2)))]
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_no_repeated_sales(spark, scratch):
    write_sales(spark, scratch, [{"property_address": "1 ELM, YORK", "sale_price": 5}])
    assert reports.repeat_sale_price_index(spark, scratch).collect() == []


def test_register_takes_each_fact_from_its_newest_source(spark, scratch):
    write_sales(
        spark,
        scratch,
        [
            {"sale_date": "2015-01-01", "sale_price": 1, "owner_name": "OLD", "owner_address": "1 A ST", "acreage": 0.5, "land_value": 3},
            {"sale_date": "2016-01-01", "sale_price": 2, "owner_name": "NEW", "tax_district": "", "property_address": "old"},
            {"sale_date": "2016-01-01", "sale_price": None, "land_use": "FARM", "acreage": 0.7, "property_address": "new"},
            {"sale_date": "junk", "sale_price": 9, "owner_name": "UNDATED", "tax_district": "T", "land_value": 4},
            {"parcel_id": "q", "sale_date": "junk"},
            {"parcel_id": None},
            # a reload of the first record replaces it
            {"unique_id": 1, "sale_date": "2015-01-01", "owner_name": "OLD", "acreage": 0.5, "loaded_at": datetime(2022, 1, 1)},
        ],
    )
    assert as_bag(reports.parcel_register(spark, scratch).collect()) == as_bag(
        [
            ("p", "FARM", "new", date(2016, 1, 1), None, "NEW", None, 0.7, "", 4, 4),
            ("q", "HOME", None, None, None, None, None, None, None, None, 1),
        ]
    )


def test_conflicting_entries_are_those_that_duplicate_removal_keeps_several_of(spark, scratch, small_dir):
    same = {"property_address": "1 A ST, YORK", "sale_price": 5, "legal_reference": "x"}
    other = same | {"legal_reference": "y"}
    write_sales(
        spark,
        scratch,
        [
            same | {"owner_name": "A", "acreage": 0.0},
            # the address is filled and the date reads the same
            same | {"owner_name": "a", "acreage": -0.0, "property_address": None, "sale_date": "January 1, 2015"},
            same | {"unique_id": 1, "owner_name": "A", "land_value": 3, "acreage": 0.0},
            other | {"owner_name": "A"},
            other | {"owner_name": "A"},
        ],
    )
    rows = reports.sales_conflicting_entries(spark, scratch).collect()
    assert [tuple(r) for r in rows] == [("p", "1 A ST, YORK", 5, date(2015, 1, 1), "x", 1, 2, ["owner_name", "land_value"])]
    key = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
    cleaned = standardize_date(fill_from_peers(sales.sales(spark, small_dir)), "sale_date")
    several = delete_duplicates(cleaned).groupBy(*key).count().where("count > 1").select(*key)
    listed = reports.sales_conflicting_entries(spark, small_dir).select(*key)
    assert as_bag(listed.collect()) == as_bag(several.collect()) != []


def test_prices_far_from_comparable_sales(spark, scratch):
    sale = lambda price, **more: {"property_address": "1 MAIN ST, York", "sale_price": price} | more
    write_sales(
        spark,
        scratch,
        [
            sale(100), sale(100, parcel_id="q"), sale(110), sale(500), sale(499), sale(20), sale(21), sale(0),
            sale(9999, sale_date="2016-01-01"),  # nothing to compare with
            sale(10, land_use="SHOP"), sale(2, land_use="SHOP", sale_date="unknown"),
            sale(500, legal_reference="4"),  # entered again
        ],
    )
    found = reports.sale_price_outliers(spark, scratch).select("unique_id", "city", "sale_price", "usual_price", "number_of_comparables")
    assert as_bag(found.collect()) == as_bag([(4, "YORK", 500, 100.0, 7), (6, "YORK", 20, 100.0, 7)])


def test_unknown_land_use_city_and_date_are_comparable_with_each_other(spark, scratch):
    write_sales(spark, scratch, [{"land_use": None, "sale_date": "unknown", "sale_price": p} for p in (10, 10, 11, 55, 2, None)])
    found = reports.sale_price_outliers(spark, scratch)
    assert as_bag(found.collect()) == as_bag(
        [(4, "p", None, None, None, 55, 10.0, 5), (5, "p", None, None, None, 2, 10.0, 5)]
    )
    # sales meet the finished medians in one step
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def test_owners_linked_over_several_parcels(spark, scratch):
    owned = lambda parcel, owner, acres=None, land=None: {
        "parcel_id": parcel, "owner_name": owner, "acreage": acres, "land_value": land
    }
    write_sales(
        spark,
        scratch,
        [
            owned("1", "Ann & Bob", 1.0, 10), owned("2", "bob&CY ", 2.0), owned("3", " & dee&cy", 0.5, 5),
            owned("4", "Eve"), owned("5", "EVE & eve", None, 3), owned("6", " & "), owned("7", None, 9.0), owned("8", "Flo"),
        ],
    )
    assert as_bag(reports.owner_groups(spark, scratch).collect()) == as_bag(
        [("ANN", 4, 3, 3.5, 15), ("EVE", 1, 2, None, 3), ("FLO", 1, 1, None, None)]
    )
