"""Worked examples for reports and crawl logs, plus graph, ranking and estimates."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import clean, crawl_log, graph, ranking, reports
from lotscope.sources.tables import read_table

DAY = dt.date(2025, 6, 30)


def _listings(spark, rows):
    cols = schemas.LISTING_COLUMNS
    blank = {c: None for c in cols}
    return spark.createDataFrame(
        [tuple(dict(blank, **r)[c] for c in cols) for r in rows], schemas.LISTINGS
    )


def test_cohort_imputation_and_alert_example(spark):
    rows = [
        dict(vin="1", listing_id="a", url="u", status="active", title="2025 Kia Sportage LX",
             msrp=30000, price=27000, first_seen=DAY),
        dict(vin="2", listing_id="b", url="u", status="active", title="2025 Kia Sportage LX",
             msrp=32000, price=None, first_seen=DAY),
        dict(vin="3", listing_id="c", url="u", status="active", title="2025 Kia Sportage LX",
             msrp=None, price=30000, first_seen=DAY),
    ]
    cleaned = clean.cleaned_listings(_listings(spark, rows))
    got = {r.vin: (r.avg_msrp, r.implied_msrp, r.implied_price, r.discount) for r in cleaned.collect()}
    assert got == {
        "1": (31000.0, 30000.0, 27000.0, 3000.0),
        "2": (31000.0, 32000.0, 32000.0, 0.0),
        "3": (31000.0, 31000.0, 30000.0, 1000.0),
    }
    view = reports.filter_listings(cleaned)
    alerts = reports.new_listing_alerts(view, DAY)
    assert [r.vin for r in alerts.collect()] == ["1"]


def test_hot_and_missing_cohorts_are_dealt_over_join_keys(spark):
    titles = ["2025 Kia Sportage LX"] * 2000 + [None] * 2000 + [f"2025 Other {i}" for i in range(10)]
    rows = [dict(vin=str(i), title=t, msrp=30000 if i % 2 else None) for i, t in enumerate(titles)]
    classified = clean.classify_titles(_listings(spark, rows))
    keys = clean.deal_shares(classified).groupBy(*clean.COHORT, "_share").count()
    assert keys.agg(F.max("count")).first()[0] < 200
    implied = clean.impute_prices(classified).groupBy("title").agg(F.count("implied_msrp").alias("n"))
    got = {r.title: r.n for r in implied.collect()}
    assert got[titles[0]] == 2000 and got[None] == 1000


def test_removal_ratio_zero_divisors(spark):
    presence = spark.createDataFrame(
        [("v1", "removed", "2025", "M", "T", False),
         ("v2", "removed", "2025", "M", "T", False),
         ("v3", "removed", "2025", "M", "T", False)],
        "vin string, presence string, year string, model string, trim string, added_today boolean",
    )
    row = reports.removal_ratio(presence).first()
    assert (row.active, row.removed, row.added_today, row.removed_ratio, row.net_ratio) == (
        0, 3, 0, 3.0, 0.0)


def test_price_drop_series(spark):
    history = spark.createDataFrame(
        [(1, "A", DAY - dt.timedelta(days=1), 100), (2, "A", DAY, 90),
         (3, "B", DAY - dt.timedelta(days=2), 100), (4, "B", DAY - dt.timedelta(days=1), 90),
         (5, "B", DAY, 90), (6, "C", DAY, 50)],
        schemas.PRICE_HISTORY,
    )
    assert [r.vin for r in reports.price_drops(history).collect()] == ["A"]
    changes = {(r.vin, r.change) for r in reports.price_change_log(history).collect()}
    assert changes == {("A", -10), ("B", -10)}


def test_format_report(spark):
    summary = spark.createDataFrame(
        [("2025", "K", "M", "T", 1, 2.0, -1234.4, 1234567.5, 0.125),
         ("2025", "K", "M", "U", 1, None, None, 2.5, 0.135)],
        "year string, make string, model string, trim string, vehicles_seen bigint, "
        "avg_days_on_lot double, avg_price double, avg_discount double, avg_discount_rate double",
    )
    got = [tuple(r)[6:] for r in reports.format_report(summary).orderBy("trim").collect()]
    assert got == [("$-1,234", "$1,234,568", "12%"), (None, "$2", "14%")]


def test_job_stats_example(spark):
    base = dt.datetime(2025, 6, 24, 6, 0, 0)
    rows = [("r", "fetch", "start", base + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 1, 2])]
    rows += [("r", "fetch", "complete", base + dt.timedelta(seconds=s), 10 + i)
             for i, s in enumerate([4, 7])]
    events = spark.createDataFrame(rows, schemas.JOB_EVENTS)
    row = crawl_log.job_stats(events).first()
    assert (row.created, row.completed, row.avg_time, row.eta, row.eta_label) == (
        3, 2, 5.0, 5.0, "0m 5s")


def _job_events(spark, kinds_by_type, second=dt.timedelta(seconds=1)):
    """Events of one run from (second, kind) lists per job type, numbered in order of time."""
    base = dt.datetime(2025, 6, 24, 6, 0, 0)
    rows = [
        ("r", job, kind, base + at * second, seq)
        for job, events in kinds_by_type.items()
        for seq, (at, kind) in enumerate(events)
    ]
    return spark.createDataFrame(rows, schemas.JOB_EVENTS)


# Starts at 0, 2 and 3 s and completions at 1, 1 and 5 s: the second completion finds no start.
EARLY_COMPLETION = [(0, "start"), (1, "complete"), (1, "complete"), (2, "start"), (3, "start"), (5, "complete")]


def test_completion_without_a_waiting_start_takes_none(spark):
    row = crawl_log.job_stats(_job_events(spark, {"fetch": EARLY_COMPLETION})).first()
    assert (row.created, row.completed, row.eta, row.eta_label) == (3, 3, 0.0, "--")
    assert row.avg_time == pytest.approx(4 / 3)


def test_job_times_equal_a_queue_of_waiting_starts(spark):
    rng = random.Random(5)
    # The busy type holds most events, so its balance runs over several partitions.
    sizes = {"busy": 4000, "late": 300, "one": 1}
    events = {
        job: sorted((rng.randrange(n), rng.choice(["start", "complete"])) for _ in range(n))
        for job, n in sizes.items()
    }
    got = {r.job_type: r for r in crawl_log.job_stats(_job_events(spark, events).repartition(8)).collect()}
    for job, listed in events.items():
        waiting, total, done = collections.deque(), 0, 0
        for at, kind in listed:
            if kind == "start":
                waiting.append(at)
            else:
                done += 1
                total += at - waiting.popleft() if waiting else 0
        assert got[job].avg_time == pytest.approx(total / done if done else 0)


def test_healthy_keys_fallback(spark):
    # Made-up client keys for the test.
    log = spark.createDataFrame(
        [(1, "u", " key-a ", 200, dt.datetime(2025, 6, 1), "ok", 2),
         (2, "u", "key-a", 503, dt.datetime(2025, 6, 1), "x", 1)],
        schemas.FETCH_LOG,
    )
    previous = spark.createDataFrame([("key-b",)], "client_key string")
    got = [tuple(r) for r in crawl_log.healthy_keys(crawl_log.key_outcomes(log), previous).collect()]
    assert got == [("key-b", "previous")]
    good = log.filter(F.col("attempt_id") == 1)
    got = [tuple(r) for r in crawl_log.healthy_keys(crawl_log.key_outcomes(good), previous).collect()]
    assert got == [("key-a", "log")]


def test_search_plan_urls(spark):
    targets = spark.createDataFrame([("kia", "kia-sportage"), ("kia", "kia-sportage"),
                                     (" Ki a", "x*y"), ("nissan", None)], schemas.SEARCH_TARGETS)
    plan = crawl_log.search_plan(targets, pages=2, zip_code="77080", radius=300)
    assert plan.count() == 2 * 2 * 2
    url = plan.filter((F.col("make") == " Ki a") & (F.col("page") == 2)
                      & (F.col("search_scope") == "national")).first().url
    assert url.endswith("?makes%5B%5D=+Ki+a&models%5B%5D=x%2Ay&stock_type=new&zip=77080"
                        "&page=2&page_size=100&maximum_distance=all")


def _union_find_components(edges, vins):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vin in vins:
        find(("v", vin))
    for vin, lid in edges:
        parent[find(("v", vin))] = find(("l", lid))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        vins_in = sorted(n[1] for n in members if n[0] == "v")
        lids = [n for n in members if n[0] == "l"]
        for vin in vins_in:
            out[vin] = (vins_in[0], len(vins_in), len(lids))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"V{rng.randrange(60):03d}", f"L{rng.randrange(50):03d}") for _ in range(70)]
    edges += [(f"V{i:03d}", f"L{i + 100:03d}") for i in range(100, 110)]
    edges += [(f"V{i:03d}", f"L{i + 101:03d}") for i in range(100, 109)]  # a long chain
    vins = sorted({v for v, _ in edges} | {"V999"})
    edges_df = spark.createDataFrame(edges, "vin string, listing_id string")
    vins_df = spark.createDataFrame([(v,) for v in vins], "vin string")
    got = {r.vin: (r.component, r.n_vins, r.n_listing_ids)
           for r in graph.vin_components(graph.link_edges(edges_df), vins_df).collect()}
    assert got == _union_find_components(edges, vins)


def test_rank_values_matches_sorted_order(spark):
    rng = random.Random(3)
    values = sorted({"".join(rng.choice("aBz09 é") for _ in range(rng.randrange(1, 6)))
                     for _ in range(500)})
    df = spark.createDataFrame([(v, "g" if i % 3 else "h") for i, v in enumerate(values)],
                               "value string, grp string")
    got = {(r.grp, r.value): r.rank for r in ranking.rank_values(df, "value", "grp").collect()}
    expected = {}
    for grp in ("g", "h"):
        members = sorted((v for (g, v) in [(r[1], r[0]) for r in df.collect()] if g == grp),
                         key=lambda s: s.encode("utf-8"))
        for i, v in enumerate(members, 1):
            expected[(grp, v)] = i
    assert got == expected


def test_approx_counts_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    listings = read_table(spark, root, "listings")
    observations = read_table(spark, root, "observations")
    approx = reports.approx_model_trim_counts(listings, observations)
    keys = ["year", "make", "model", "trim"]
    rows = observations.filter(F.col("title").isNotNull() & (F.col("vin") != "")).select(
        "vin", "title").unionByName(listings.select("vin", "title"))
    from lotscope.functions.titles import classify_title

    cls = classify_title(F.col("title"))
    exact = (rows.select("vin", *[cls[k].alias(k) for k in keys]).dropna(subset=keys)
             .groupBy(*keys).agg(F.count_distinct("vin").alias("exact")))
    joined = exact.join(approx, keys, "full_outer").collect()
    assert joined
    for row in joined:
        assert row.exact is not None and row.approx_vehicles is not None
        assert abs(row.approx_vehicles - row.exact) <= 0.05 * row.exact


def test_vin_listing_components_on_tables(spark, data_dir):
    from lotscope.plans import ingest_runs

    root = f"{data_dir}/odd"
    listings = read_table(spark, root, "listings").select("vin", "listing_id").collect()
    observations = read_table(spark, root, "observations").select("vin", "listing_id").collect()
    rows = [tuple(r) for r in listings + observations if r.vin]
    edges = [(v, lid) for v, lid in rows if lid]
    vins = {v for v, _ in rows}
    got = {r.vin: (r.component, r.n_vins, r.n_listing_ids)
           for r in ingest_runs.vin_listing_components(spark, root).collect()}
    assert got == _union_find_components(edges, vins)


def test_deal_alerts_true_values_switch(spark, data_dir):
    from lotscope.plans import reporting

    root = f"{data_dir}/odd"
    alerts = reporting.combined_alerts(spark, root)
    every = reports.deal_alerts(alerts)
    real = reports.deal_alerts(alerts, only_true_values=True)
    assert real.filter(~F.col("has_true_values")).count() == 0
    assert real.count() == every.filter(F.col("has_true_values")).count()
    assert every.count() == alerts.count()


def test_filter_listings_parameters(spark, data_dir):
    cleaned = clean.cleaned_listings(read_table(spark, f"{data_dir}/odd", "listings"))
    view = reports.filter_listings(cleaned, models=["Rav4", "CRV"], scope="local", years=["2025"])
    rows = view.select("model", "search_scope", "year").distinct().collect()
    assert rows and all(r.model in ("Rav4", "CRV") and r.search_scope == "local"
                        and r.year == "2025" for r in rows)
    assert reports.filter_listings(cleaned).count() == cleaned.count()
