"""Column functions: parsing rules, text helpers and title classification."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotscope.functions import parsing, text, titles


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_price(spark):
    values = ["$31,500", "Not Priced", "$31,500.50", None, "$ 1,234 ", "$-5", "31500", "$", "$1_000"]
    assert _one(spark, values, parsing.parse_price) == [
        31500, None, None, None, 1234, -5, None, None, None
    ]


def test_parse_msrp(spark):
    values = ["MSRP $33,900", "$1400 price drop", "msrp $33,900", "", None, "MSRP $+12"]
    assert _one(spark, values, parsing.parse_msrp) == [33900, None, None, None, None, 12]


def test_parse_mileage(spark):
    values = ["1,204 mi.", "0 mi.", "-3 mi.", "n/a", None, "12"]
    assert _one(spark, values, parsing.parse_mileage) == [1204, 0, None, None, None, 12]


def test_parse_days(spark):
    values = [" 56 ", "New arrival", "-2", None, " 7 "]
    assert _one(spark, values, parsing.parse_days) == [56, None, -2, None, 7]


def test_parse_distance(spark):
    values = [
        "Town (West), TX (12 mi.)",
        "Arquin, NM (1,802 mi.)",
        "Yorfairdun, TN",
        "Place (garbled mi.)",
        None,
        "Dunglenmont, AR (139",
    ]
    assert _one(spark, values, parsing.parse_distance) == [12, 1802, None, None, None, 139]


def test_shipping_cost(spark):
    df = spark.createDataFrame([(802,), (0,), (None,), (1,)], "d bigint")
    got = [r[0] for r in df.select(parsing.shipping_cost(F.col("d"))).collect()]
    assert got == [601.5, None, None, 0.75]


def test_listed_on(spark):
    df = spark.createDataFrame(
        [(28, dt.date(2025, 6, 30)), (0, dt.date(2025, 6, 30)), (None, dt.date(2025, 6, 30)),
         (10**12, dt.date(2025, 6, 30))],
        "d bigint, o date",
    )
    got = [r[0] for r in df.select(parsing.listed_on(F.col("d"), F.col("o"))).collect()]
    assert got == [dt.date(2025, 6, 2), None, None, None]


def test_strip_and_blank(spark):
    values = ["  a b  ", " x　", "\n\t", None, ""]
    assert _one(spark, values, text.strip_space) == ["a b", "x", "", None, ""]
    assert _one(spark, values, text.is_blank) == [False, False, True, True, True]


def test_form_encode(spark):
    values = ["makes[]", " Kia", "a*b~c", "é", "volkswagen-tiguan"]
    assert _one(spark, values, text.form_encode) == [
        "makes%5B%5D", "+Kia", "a%2Ab~c", "%C3%A9", "volkswagen-tiguan"
    ]


@pytest.mark.parametrize(
    "title, year",
    [
        ("2025 Toyota RAV4", "2025"),
        ("2026 and 2023 both", "2023"),
        ("2018 Honda CR-V", None),
        ("Model 120251 odd", "2025"),
        (None, None),
    ],
)
def test_title_year(spark, title, year):
    assert _one(spark, [title], titles.title_year) == [year]


@pytest.mark.parametrize(
    "title, make, model, trim",
    [
        ("2025 Volkswagen Tiguan SEL R-Line", "Volkswagen", "Tiguan", "R-Line"),
        # " SE" shadows " SEL": a Volkswagen SEL reads as SE.
        ("2025 Volkswagen Tiguan 2.0T SEL 4MOTION", "Volkswagen", "Tiguan", "SE"),
        ("2025 volkswagen tiguan wolfsburg", "Volkswagen", "Tiguan", "Wolfsburg"),
        ("2025 Volkswagen Tiguan", "Volkswagen", "Tiguan", None),
        ("2025 Honda CR-V Hybrid Sport-L", "Honda", "CRV", "Sport L"),
        ("2025 Honda CR-V Hybrid Sport Touring", "Honda", "CRV", "Touring"),
        ("2025 Kia Sportage Hybrid X-Line EX", "Kia", "Sportage", "EX"),
        ("2025 Subaru Forester Hybrid", "Subaru", "Forester", "N/A"),
        ("2025 Hyundai Tucson Hybrid N Line", "Hyundai", "Tucson", "N-Line"),
        ("2025 Hyundai Tucson Hybrid Limited", "Hyundai", "Tucson", "Limited"),
        ("2025 Mazda CX-50 Hybrid Premium Plus", "Mazda", "cx-50", "Prem Plus"),
        # Any Toyota is a Rav4, and "XSE" contains "SE".
        ("2025 Toyota Camry XSE", "Toyota", "Rav4", "SE"),
        ("2025 Toyota RAV4 Hybrid XLE Premium", "Toyota", "Rav4", "XLE"),
        ("2026 Toyota RAV4 Hybrid", "Toyota", "Rav4", "N/A"),
        ("2024 Hyundai Santa Fe Hybrid Limited", "Hyundai", "Santa Fe", "Santa Fe"),
        ("2025 Ford Escape PHEV Base SE", "Ford", "Escape-PHEV", "base"),
        ("2025 Ford Escape PHEV SE", "Ford", "Escape-PHEV", "SE"),
        # "ST-Line Select" contains "SE" and matches it before "Line".
        ("2025 Ford Escape ST-Line Select", "Ford", "Escape", "SE"),
        ("2025 Ford Escape ST-Line", "Ford", "Escape", "ST-Line"),
        ("  2025  Jeep Compass Latitude ", "  2025  Jeep Compass Latitude ",
         "  2025  Jeep Compass Latitude ", "  2025  Jeep Compass Latitude "),
        (None, None, None, None),
    ],
)
def test_title_classification(spark, title, make, model, trim):
    df = spark.createDataFrame([(title,)], "t string")
    cols = titles.classify_title(F.col("t"))
    row = df.select(cols["make"], cols["model"], cols["trim"]).first()
    assert tuple(row) == (make, model, trim)


def test_custom_rules(spark):
    rules = [titles.TitleFamily(("Outlander",), "Mitsubishi", "Outlander",
                                [titles.TrimRule("SEL", "SEL")], "ES")]
    df = spark.createDataFrame([("2024 Mitsubishi Outlander PHEV SEL",), ("Outlander",)], "t string")
    got = [tuple(r) for r in df.select(titles.title_trim(F.col("t"), rules)).collect()]
    assert got == [("SEL",), ("ES",)]
