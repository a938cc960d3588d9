"""Page extraction round trips: render pages from known values, parse on Spark.

All page content here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import html

import pyarrow as pa

from lotscope import schemas
from lotscope.operators import extract
from lotscope.plans.ingest_runs import _assembled

DAY = dt.date(2025, 6, 30)
ROOT = "https://site.test"


def _card(listing_id, title, price, msrp, dealer, location, href, img, classes="vehicle-card"):
    lid = "" if listing_id is None else f' data-listing-id="{html.escape(listing_id)}"'
    link = "" if href is None else f'<a class="image-gallery-link" href="{href}">'
    image = "" if img is None else f'<img class="vehicle-image lazy" src="{img}" alt="">'
    return (
        f'<div class="{classes}"{lid}>{link}{image}{"</a>" if href else ""}'
        f'<h2 class="title"> {title} </h2>'
        f'<div class="price-section"><span class="primary-price">{price}</span>'
        f'<span class="secondary-price">{msrp}</span></div>'
        f'<div class="dealer-name"><strong>{dealer}</strong></div>'
        f'<div class="miles-from">{location}</div></div>'
    )


def _page(cards):
    return "<!DOCTYPE html><html><body><div class='vehicle-cards'>" + "".join(cards) + "</div></body></html>"


def _pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PAGES)


def test_cards_round_trip(spark):
    cards = [
        _card("a1", "2025 Kia <b>Sportage</b> &amp; more", "$31,500", "MSRP $32,000",
              "Dealer &amp; Sons", "Town (West), TX (12 mi.)", "/vd/a1/", "https://img.test/1.jpg",
              classes="vehicle-card featured"),
        # A sponsored card without an advert id is skipped.
        _card(None, "Sponsored", "$1", "", "x", "y", "/vd/s/", None),
        _card("", "Empty id", "$1", "", "x", "y", "/vd/e/", None),
        _card("b2", "2024 Honda CR-V", "Not Priced", "", "Honda Town", "City, ST", None, None,
              classes="vehicle-card  vehicle-card--compact"),
    ]
    pages = _pages_df(spark, [
        (1, "u1", "search", "local", DAY, _page(cards)),
        (2, "u2", "search", "national", DAY, "   "),
    ])
    got = [tuple(r) for r in extract.extract_cards(pages, ROOT).orderBy("page_id", "position").collect()]
    assert got == [
        (1, 1, DAY, "local", "a1", "2025 Kia Sportage & more", "Dealer & Sons",
         "Town (West), TX (12 mi.)", "$31,500", "MSRP $32,000", ROOT + "/vd/a1/",
         "https://img.test/1.jpg"),
        (1, 2, DAY, "local", "b2", "2024 Honda CR-V", "Honda Town", "City, ST", "Not Priced",
         "", None, None),
    ]
    typed = extract.parse_card_values(extract.extract_cards(pages, ROOT)).orderBy("position")
    assert [tuple(r) for r in typed.select("price", "msrp", "distance", "shipping_cost").collect()] == [
        (31500, 32000, 12, 9.0),
        (None, None, None, None),
    ]


def _detail(vin_label="Vin ", vin=" 1ABC ", mileage="1,204 mi.", days="56", price="$34,300",
            notice="<spark-notification class='unlisted-notification'></spark-notification>"):
    return (
        "<html><body><section><span class='primary-price'>" + price + "</span>"
        "<dl><dt>Color</dt><dd>Gray</dd>"
        f"<dt>{vin_label}</dt><dd>{vin}</dd><dt>Mileage</dt><dd>{mileage}</dd></dl>"
        "<div class='price-history-summary'><div class='listed-time'><strong>"
        + days + "</strong> days on site</div></div>" + notice + "</body></html>"
    )


def test_detail_round_trip(spark):
    pages = _pages_df(spark, [
        (1, "d1", "detail", None, DAY, _detail()),
        (2, "d2", "detail", None, DAY, _detail(
            vin_label="VIN", mileage="n/a", days="New arrival", price="Contact dealer",
            notice="<spark-notification class='unlisted-notification x' open>gone</spark-notification>")),
        # Two VIN labels: the last one wins.
        (3, "d3", "detail", None, DAY, _detail().replace(
            "<dt>Color</dt><dd>Gray</dd>", "<dt>vin</dt><dd>FIRST</dd>")),
        (4, "d4", "detail", None, DAY, "<html><body>Access denied</body></html>"),
        (5, "d5", "detail", None, DAY, ""),
    ])
    got = {r.page_id: tuple(r) for r in extract.detail_fields(pages).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1][3:] == ("1ABC", "1,204 mi.", "56", "$34,300", True)
    assert got[2][3:] == ("1ABC", "n/a", "New arrival", "Contact dealer", False)
    assert got[3][3] == "1ABC"
    assert got[4][3:] == (None, None, None, None, True)
    typed = {r.page_id: r for r in extract.parse_detail_values(extract.detail_fields(pages)).collect()}
    assert (typed[1].mileage, typed[1].days_on_market, typed[1].price) == (1204, 56, 34300)
    assert typed[1].date_added == dt.date(2025, 5, 5)
    assert (typed[2].mileage, typed[2].days_on_market, typed[2].price) == (None, None, None)


def test_dedupe_prefers_local_then_page_order(spark):
    cards = spark.createDataFrame(
        [
            (5, 3, DAY, "national", "x", None, None, None, None, None, "n", None),
            (9, 7, DAY, "local", "x", None, None, None, None, None, "l9", None),
            (9, 2, DAY, "local", "x", None, None, None, None, None, "l2", None),
            (1, 1, DAY, "national", "y", None, None, None, None, None, "y1", None),
            (1, 1, DAY + dt.timedelta(days=1), "national", "x", None, None, None, None, None, "next", None),
        ],
        schemas.CARDS,
    )
    got = {(r.listing_id, r.observed_on): r.url for r in extract.dedupe_cards(cards).collect()}
    assert got == {("x", DAY): "l2", ("y", DAY): "y1", ("x", DAY + dt.timedelta(days=1)): "next"}


def test_known_and_frontier_split_the_cards(spark, data_dir):
    root = f"{data_dir}/odd"
    from lotscope.sources.tables import read_table

    raw = read_table(spark, root, "raw_pages")
    listings = read_table(spark, root, "listings")
    deduped = extract.dedupe_cards(extract.extract_cards(extract.search_pages(raw)))
    known = extract.known_listing_updates(deduped, listings).select("listing_id", "observed_on")
    frontier = extract.new_listing_frontier(deduped, listings).select("listing_id", "observed_on")
    all_keys = deduped.select("listing_id", "observed_on")
    assert known.intersect(frontier).count() == 0
    assert known.union(frontier).exceptAll(all_keys).count() == 0
    assert all_keys.exceptAll(known.union(frontier)).count() == 0
    assembled = _assembled(raw, deduped, listings)
    assert assembled.join(known, ["listing_id", "observed_on"]).count() == 0


def test_records_leave_before_all_pages_are_read():
    page = _page([_card(f"a{i}", "t", "$1", "", "d", "l", None, None) for i in range(50)])
    names = ["page_id", "observed_on", "search_scope", "html"]
    taken = []

    def batches():
        for first in (0, 200):
            taken.append(first)
            ids = list(range(first, first + 200))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([DAY] * 200), pa.array(["local"] * 200), pa.array([page] * 200)], names
            )

    read = extract._read_pages(extract._cards_of_page(ROOT), extract._CARDS_ARROW)(batches())
    first = next(read)
    assert taken == [0] and first.num_rows <= extract.RECORDS_HELD + 50
    rest = list(read)
    assert all(b.num_rows <= extract.RECORDS_HELD + 50 for b in rest)
    assert first.num_rows + sum(b.num_rows for b in rest) == 400 * 50
