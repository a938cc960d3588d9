"""Crawl planning and crawl-log analytics.

The crawler's request plan, its HTTP attempt log and its job event log are
tables here, so request totals, per-key health, page coverage and job
progress are ordinary aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.functions.text import form_encode, is_blank, strip_space
from lotscope.operators.ranking import join_parts, rank_values, sorted_parts
from lotscope.sources.key_files import clean_key_set

# Search request defaults: result pages per target, home ZIP code and local
# radius in miles, adverts per page, and the results endpoint.
SEARCH_PAGES = 40
SEARCH_ZIP = "77080"
SEARCH_RADIUS = 300
PAGE_SIZE = 100
SEARCH_BASE_URL = "https://www.autolot.example/shopping/results/"
SCOPES = ("local", "national")


def _param(name: str, value: Column, first: bool = False) -> Column:
    return F.concat(
        F.lit("" if first else "&"), form_encode(F.lit(name)), F.lit("="), form_encode(value)
    )


def search_plan(
    targets: DataFrame,
    pages: int = SEARCH_PAGES,
    zip_code: str = SEARCH_ZIP,
    radius: int = SEARCH_RADIUS,
    page_size: int = PAGE_SIZE,
    base_url: str = SEARCH_BASE_URL,
) -> DataFrame:
    """Every distinct (make, model) target x page 1..pages x scope, with its URL.

    Values are used as stored; a target with a NULL make or model gives no rows.
    """
    distinct_targets = (
        targets.filter(F.col("make").isNotNull() & F.col("model").isNotNull())
        .select("make", "model")
        .distinct()
    )
    expanded = distinct_targets.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.lit(pages)))
    ).withColumn("search_scope", F.explode(F.array(*[F.lit(s) for s in SCOPES])))
    distance = F.when(F.col("search_scope") == "local", F.lit(str(radius))).otherwise("all")
    url = F.concat(
        F.lit(base_url + "?"),
        _param("makes[]", F.col("make"), first=True),
        _param("models[]", F.col("model")),
        _param("stock_type", F.lit("new")),
        _param("zip", F.lit(zip_code)),
        _param("page", F.col("page").cast("string")),
        _param("page_size", F.lit(str(page_size))),
        _param("maximum_distance", distance),
    )
    return expanded.select("make", "model", F.col("page").cast("int"), "search_scope", url.alias("url"))


def search_coverage(plan: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Planned, fetched and missing search requests per target and scope.

    A request is fetched when a non-blank search page with exactly its URL
    exists on any day.
    """
    fetched = (
        raw_pages.filter((F.col("kind") == "search") & ~is_blank(F.col("html")))
        .select("url")
        .distinct()
        .withColumn("_fetched", F.lit(1))
    )
    joined = plan.join(fetched, on="url", how="left")
    return (
        joined.groupBy("make", "model", "search_scope")
        .agg(
            F.count(F.lit(1)).alias("planned"),
            F.count("_fetched").alias("fetched"),
        )
        .withColumn("missing", F.col("planned") - F.col("fetched"))
    )


#: Why a page is to be fetched, most urgent first.
FETCH_PRIORITIES = {"search": 1, "detail": 3, "verify": 10}


def fetch_queue(
    plan: DataFrame, frontier: DataFrame, stale: DataFrame, day_pages: DataFrame, day_details: DataFrame
) -> DataFrame:
    """The pages still to fetch on a day: ``url``, ``reason`` and ``priority``, one row per URL.

    Wanted are the search pages of ``plan``, the detail pages of new adverts (``frontier``)
    and those of ``stale`` listings.  ``day_pages`` are the pages fetched that day: a
    non-blank page of its kind answers a search or a re-check.  A new advert also needs a
    readable VIN, so ``day_details`` are that day's detail fields.  A URL wanted for
    several reasons goes by the most urgent one.
    """
    full = day_pages.filter(~is_blank(F.col("html"))).select("kind", "url")
    named = day_details.filter(F.coalesce(F.col("vin"), F.lit("")) != "")
    wanted = {
        "search": (plan, full.filter(F.col("kind") == "search")),
        "detail": (frontier, named),
        "verify": (stale, full.filter(F.col("kind") == "detail")),
    }
    open_urls = [
        urls.select("url", F.struct(F.lit(FETCH_PRIORITIES[reason]).alias("priority"), F.lit(reason).alias("reason")).alias("why"))
        .filter(F.col("url").isNotNull())
        .join(fetched.select("url"), "url", "left_anti")
        for reason, (urls, fetched) in wanted.items()
    ]
    best = reduce(DataFrame.unionByName, open_urls).groupBy("url").agg(F.min("why").alias("why"))
    return best.select("url", "why.reason", "why.priority")


def _usable(fetch_log: DataFrame) -> Column:
    return (F.col("status_code") == 200) & ~is_blank(F.col("body"))


def usable_pages(fetch_log: DataFrame) -> DataFrame:
    """Per URL, its first usable attempt (status 200, non-blank body).

    First means earliest ``fetched_at``, then lowest ``attempt_id``.  The rank
    filter runs as a partial group limit, so a URL retried many times ships
    one row per task.
    """
    window = Window.partitionBy("url").orderBy("fetched_at", "attempt_id")
    return (
        fetch_log.filter(_usable(fetch_log))
        .withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .select("url", "attempt_id", "fetched_at", "body")
    )


def fetch_totals(fetch_log: DataFrame) -> DataFrame:
    """Requests answered (any status code) and bytes downloaded."""
    return fetch_log.filter(F.col("status_code").isNotNull()).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("bytes_downloaded"),
    )


def key_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Successes, failures and latest attempt per stripped client key."""
    ok = F.coalesce(_usable(fetch_log), F.lit(False))
    return (
        fetch_log.withColumn("client_key", strip_space(F.col("client_key")))
        .filter(F.col("client_key") != "")
        .groupBy("client_key")
        .agg(
            F.count_if(ok).alias("successes"),
            F.count_if(~ok).alias("failures"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )


def client_key_set(lines: DataFrame) -> DataFrame:
    """Clean key set with ``rank``, its position in code-point order."""
    return rank_values(clean_key_set(lines), order="client_key").select(
        "client_key", F.col("rank").cast("int")
    )


def healthy_candidates(outcomes: DataFrame) -> DataFrame:
    """Keys that succeeded at least once and never failed."""
    return outcomes.filter((F.col("successes") > 0) & (F.col("failures") == 0)).select(
        "client_key"
    )


def healthy_keys(outcomes: DataFrame, previous: DataFrame) -> DataFrame:
    """Healthy keys from the log, or the previous set when the log has none.

    The fallback is part of the plan: the previous set joins a one-row count
    of candidates and survives only when that count is zero.
    """
    candidates = healthy_candidates(outcomes)
    found = candidates.agg(F.count(F.lit(1)).alias("_found"))
    fallback = (
        previous.select("client_key")
        .crossJoin(F.broadcast(found))
        .filter(F.col("_found") == 0)
        .select("client_key", F.lit("previous").alias("source"))
    )
    return candidates.withColumn("source", F.lit("log")).unionByName(fallback)


def _eta_label(eta: Column) -> Column:
    whole = F.floor(eta).cast("bigint")
    return F.when(
        eta > 0,
        F.concat(
            F.floor(whole / 60).cast("bigint").cast("string"),
            F.lit("m "),
            F.pmod(whole, F.lit(60)).cast("string"),
            F.lit("s"),
        ),
    ).otherwise(F.lit("--"))


def paired_time(events: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the summed microseconds from starts to the completions that took them.

    A completion takes the earliest waiting start.  ``_balance`` counts starts less
    completions so far: a completion that brings it to a new low below zero finds no start
    waiting and takes none.  As starts are taken in order, the taken ones are the first
    ones, so the sum needs no pairs, only which rows take part.  Balances run within the
    partitions of the sorted events and go on over one summary row per partition and
    group, which spreads a busy group over many tasks.
    """
    start = F.col("kind") == "start"
    rows = sorted_parts(events.filter(F.col("kind").isin("start", "complete")).select(*group, "kind", "ts", "seq"), [*group, "ts", "seq"])
    so_far = Window.partitionBy("_part", *group).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_balance", F.sum(F.when(start, 1).otherwise(-1)).over(so_far)).withColumn(
        "_starts", F.count_if(start).over(so_far)
    )
    rows = rows.withColumn("_low", F.min("_balance").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))

    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    parts = (
        rows.groupBy("_part", *group)
        .agg(
            F.max_by("_balance", "_row").alias("_end"),
            F.min("_balance").alias("_least"),
            F.max("_starts").alias("_n"),
            F.count_if(~start).alias("_done"),
        )
        .withColumn("_base", F.coalesce(F.sum("_end").over(earlier), zero))
        .withColumn("_starts_before", F.coalesce(F.sum("_n").over(earlier), zero))
        .withColumn("_least", F.least(F.col("_base") + F.col("_least"), zero))
        .withColumn("_low_before", F.coalesce(F.min("_least").over(earlier), zero))
        .withColumn("_taken", F.sum("_done").over(Window.partitionBy(*group)) + F.min("_least").over(Window.partitionBy(*group)))
        .select("_part", *group, "_base", "_starts_before", "_low_before", "_taken")
    )
    low = F.least("_low_before", F.col("_base") + F.col("_low"))
    takes = F.when(start, F.col("_starts_before") + F.col("_starts") <= F.col("_taken")).otherwise(
        F.col("_base") + F.col("_balance") >= low
    )
    micros = F.unix_micros("ts").cast("decimal(20,0)")
    return (
        join_parts(rows, parts, group)
        .filter(takes)
        .groupBy(*group)
        .agg(F.sum(F.when(start, -micros).otherwise(micros)).cast("double").alias("micros"))
    )


def job_stats(events: DataFrame) -> DataFrame:
    """Per run and job type: created, completed, mean time, ETA and its label.

    The mean is the time of all jobs whose start and completion pair up
    (``paired_time``) over the number of completions (0 with none); ``eta`` is the
    remaining jobs times that mean.
    """
    group = ["run_id", "job_type"]
    counts = events.groupBy(*group).agg(
        F.count_if(F.col("kind") == "start").alias("created"),
        F.count_if(F.col("kind") == "complete").alias("completed"),
    )
    avg_time = F.when(
        F.col("completed") > 0,
        F.coalesce(F.col("micros"), F.lit(0.0)) / F.lit(1_000_000.0) / F.col("completed"),
    ).otherwise(F.lit(0.0))
    stats = (
        counts.join(paired_time(events, group), on=group, how="left")
        .withColumn("avg_time", avg_time)
        .withColumn("eta", (F.col("created") - F.col("completed")) * F.col("avg_time"))
    )
    return stats.select(
        *group, "created", "completed", "avg_time", "eta", _eta_label(F.col("eta")).alias("eta_label")
    )
