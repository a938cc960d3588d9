"""Near duplicates: documents whose word shingles overlap by a given share.

1. Every document gets a sketch: MinHash values of its shingles, grouped into bands.
   Documents with equal shingle sets are one class and go on as its smallest id.
2. In each band, documents with equal values meet.  They are first compared with the
   smallest of them only, which joins a large group of copies with one comparison for
   each copy.  Documents of one bucket that are still in different groups then go through
   an exact join on their rarest shingles, so no candidate is skipped.  Where very many
   documents share such a shingle, they are compared in tiles: a task counts the common
   shingles of all documents of two blocks at once, and only links leave it.
3. A candidate pair is verified sequentially: after each batch of MinHash values, it is
   dropped when the posterior probability of reaching the similarity falls below
   ``miss``.  Survivors are checked exactly on their full shingle sets.
4. The confirmed links are joined into groups.

With 6 values in each of 42 bands, a pair at a similarity of 0.8 shares no band with a
probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotscope.llm.texts import NOT_SPACE, Slice, arrow_map, drop_rows, mix, slices
from lotscope.operators.graph import connected_components
from lotscope.sources.tables import run_folder

ROWS = 6
BANDS = 42
VALUES = ROWS * BANDS
#: MinHash values compared before each decision.
STEP = 42

#: Documents that may share a rare shingle before they are compared in tiles, and those of a block.
FEW = 32
BLOCK = 1024

_seeds = np.random.Generator(np.random.PCG64(20240501))
_FACTORS = _seeds.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _seeds.integers(0, 2**32, VALUES, dtype=np.uint32)
_PLACES = _seeds.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_SEEDS = _seeds.integers(0, 2**63, 1000, dtype=np.uint64)


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every document, sorted within it, and their numbers.

    A document with fewer than ``width`` words has its whole word sequence as its one
    shingle; one without words has none.
    """
    starts, ends = part.spans(NOT_SPACE)
    words = part.hashes(starts, ends, lower=True)
    n_words = np.bincount(part.doc_of(starts), minlength=part.n)
    n_shingles = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    first_word = np.cumsum(n_words) - n_words
    doc = np.repeat(np.arange(part.n), n_shingles)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + first_word[doc]
    length = np.minimum(n_words, width)[doc]
    hashes = length.astype(np.uint64)
    for i in range(width):
        word = words[np.minimum(at + i, max(len(words) - 1, 0))]
        hashes += np.where(length > i, mix(word + _WORD_SEEDS[i]) * _PLACES[i % 16], np.uint64(0))
    hashes = mix(hashes)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(doc[order], kind="stable")]
    hashes, doc = hashes[order], doc[order]
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[fresh], np.bincount(doc[fresh], minlength=part.n)


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash values, one row for each document that has shingles."""
    sizes = sizes[sizes > 0]
    values = np.empty((len(sizes), VALUES), dtype=np.uint32)
    if not len(sizes):
        return values
    offsets = np.cumsum(sizes) - sizes
    narrow = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(VALUES):
        values[:, k] = np.minimum.reduceat(narrow * _FACTORS[k] + _SHIFTS[k], offsets)
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each document."""
    keys = np.zeros((len(values), BANDS), dtype=np.uint64)
    grouped = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    for i in range(ROWS):
        keys += grouped[:, :, i] * _PLACES[i]
    return mix(keys + np.arange(BANDS, dtype=np.uint64) * _PLACES[15])


def needed_matches(similarity: float, miss: float) -> list[tuple[int, int]]:
    """For each number of compared values, the fewest matches with which a pair goes on.

    The prior of the similarity is uniform.  Values are compared by one byte, so two
    different ones agree in 1 of 256 cases, which the likelihood takes into account.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    agree = grid + (1 - grid) / 256
    reached = grid >= similarity
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(agree) + (n - m) * np.log1p(-agree)
            weight = np.exp(log - log.max())
            if weight[reached].sum() >= miss * weight.sum():
                break
        needed.append((n, m))
    return needed


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, sizes = shingle_sets(part, width)
                values = signatures(hashes, sizes)
                has = sizes > 0
                offsets = (np.cumsum(sizes) - sizes)[has]
                print_a = np.zeros(part.n, dtype=np.uint64)
                print_b = np.zeros(part.n, dtype=np.uint64)
                if has.any():
                    print_a[has] = np.add.reduceat(hashes, offsets)
                    print_b[has] = np.add.reduceat(mix(hashes ^ _PLACES[14]), offsets)
                bounds = np.concatenate([[0], np.cumsum(has)]).astype(np.int32)
                brief = (values & np.uint32(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, part.n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(print_a.view(np.int64)),
                        pa.array(print_b.view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(bounds * BANDS), pa.array(band_keys(values).view(np.int64).reshape(-1))
                        ),
                        pa.Array.from_buffers(
                            pa.binary(), part.n, [None, pa.py_buffer(bounds * VALUES), pa.py_buffer(brief.tobytes())]
                        ),
                    ],
                    ["doc_id", "n", "print_a", "print_b", "bands", "brief"],
                )

    return run


def _bytes_of(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), width)


def _prune(similarity: float, miss: float):
    needed = needed_matches(similarity, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (_bytes_of(batch.column(c), VALUES) for c in ("brief_a", "brief_b"))
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, dtype=np.int64)
            for n, least in needed:
                matches[alive] += (a[alive, n - STEP : n] == b[alive, n - STEP : n]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _chosen_sets(width: int, members: np.ndarray):
    """Shingle sets of the documents whose id hash is marked in ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((members[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for part in slices(batch.column("text")):
                hashes, sizes = shingle_sets(part, width)
                ends = np.concatenate([[0], np.cumsum(sizes)]) * 8
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, part.n),
                        pa.Array.from_buffers(
                            pa.binary(),
                            part.n,
                            [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(hashes.tobytes())],
                        ),
                    ],
                    ["doc_id", "shingles"],
                )

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


#: Slots of the document filter; 4 MB whatever the number of documents.
_SLOTS = 1 << 25


def _slot(column) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(_SLOTS))


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of (at least) the documents in ``ids``.

    Their texts are picked while the table is read, by a bitmap of fixed size, so the
    texts of all other documents never cross the network.  A few others may slip in.
    """
    slot = _slot(ids.columns[0])
    maps = (
        ids.select(F.floor(slot / 32768).cast("int").alias("piece"), (slot % 32768).alias("bit"))
        .groupBy("piece")
        .agg(F.bitmap_construct_agg("bit").alias("map"))
        .collect()
    )
    members = np.zeros(_SLOTS // 8, dtype=np.uint8)
    for row in maps:
        members[row.piece * 4096 : (row.piece + 1) * 4096] = np.frombuffer(row.map, dtype=np.uint8)
    rows = docs.select("doc_id", "text", _slot("doc_id").alias("slot"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(rows, _chosen_sets(width, members), f"doc_id {kind}, shingles binary").dropDuplicates(["doc_id"])


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def _joined(pairs: DataFrame, table: DataFrame, value: str, name: str) -> DataFrame:
    """``pairs`` with ``value`` of both ends as ``<name>_b`` and ``<name>_a``."""
    for end in ("b", "a"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(end), F.col(value).alias(f"{name}_{end}")), end)
    return pairs


def _admissible(percent: int) -> F.Column:
    """Sets of such sizes can reach the similarity."""
    return (100 * F.least("n_a", "n_b")) >= percent * F.greatest("n_a", "n_b")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-6
) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles (words between
    white space, A-Z in lower case) have at least ``percent`` of their union in common.
    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks
    that document.  A document with fewer words has all of them as one shingle; null and
    empty texts have none and are linked with nothing.  Rows without a ``doc_id`` are
    kept, linked with nothing.  Rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    sketches = stored(
        arrow_map(
            docs,
            _sketch(width),
            f"doc_id {kind}, n long, print_a long, print_b long, bands array<long>, brief binary",
        ),
        "sketches",
    )
    same = ["n", "print_a", "print_b"]
    filled = sketches.filter((F.col("n") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = filled.join(
        classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"
    )
    banded = firsts.select("doc_id", "n", F.explode("bands").alias("band"))
    # Only bands that several documents share, which are few of all.
    buckets = (
        banded.groupBy("band")
        .agg(F.min(F.struct("doc_id", "n")).alias("hub"), F.count(F.lit(1)).alias("size"))
        .filter("size > 1")
    )
    shared = stored(
        banded.join(buckets, "band").select("band", "doc_id", "n", "hub", "size"), "shared-bands"
    )
    briefs = firsts.select("doc_id", "brief")

    def verified(pairs: DataFrame, sets: DataFrame | None, name: str) -> DataFrame:
        survivors = stored(
            arrow_map(
                _joined(pairs.select("a", "b").distinct(), briefs, "brief", "brief"),
                _prune(percent / 100, miss),
                f"a {kind}, b {kind}",
            ),
            f"{name}-survivors",
        )
        if sets is None:
            sets = stored(_sets_of(docs, _ends(survivors), width), f"{name}-sets")
        return stored(
            arrow_map(_joined(survivors, sets, "shingles", "set"), _confirm(percent), f"a {kind}, b {kind}"),
            f"{name}-links",
        )

    to_hub = shared.select(
        F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b")
    ).filter((F.col("a") < F.col("b")) & _admissible(percent))
    links = verified(to_hub, None, "hub")
    groups = connected_components(links)

    # Members of one bucket that are in different groups by now, the hub aside.
    rest = (
        shared.filter((F.col("size") > 2) & (F.col("doc_id") != F.col("hub.doc_id")))
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("band", "doc_id", "n", F.coalesce("component", "doc_id").alias("group"))
    )
    mixed = rest.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    rest = stored(rest.join(mixed.select("band"), "band"), "mixed-bands")
    sets = stored(_sets_of(docs, rest.select("doc_id"), width), "mixed-sets")
    front = stored(_rare_shingles(rest.select("doc_id", "n", "group").distinct(), sets, percent), "rare-shingles")
    across = _similar_pairs(front.filter(F.col("docs") <= FEW), percent)
    links = links.unionByName(verified(across, sets, "mixed")).unionByName(
        stored(_tile_links(front.filter(F.col("docs") > FEW), sets, percent), "tile-links")
    )
    groups = connected_components(links).select(F.col("node").alias("first"), "component")

    classes = classes.join(groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _rare_shingles(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each document by which a similar one can be found.

    Among these documents, the shingles of each are put in order of rarity.  Two sets that
    are similar enough share one near the front of both.  ``left`` counts a document's
    shingles from that one on, and ``docs`` the documents that have it.
    """
    key = sets.schema["doc_id"].simpleString().replace(":", " ", 1)
    shingles = arrow_map(sets.join(docs.select("doc_id"), "doc_id", "left_semi"), _listed, f"{key}, shingle long")
    spread = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    order = Window.partitionBy("doc_id").orderBy("docs", "shingle")
    return (
        shingles.join(spread, "shingle")
        .withColumn("before", F.row_number().over(order) - 1)
        .join(docs, "doc_id")
        .withColumn("left", F.col("n") - F.col("before"))
        .filter((F.col("docs") > 1) & (100 * F.col("left") >= percent * F.col("n")))
        .drop("before")
    )


def _similar_pairs(front: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that share a rare shingle and can reach the similarity.

    What follows the shingle in the shorter rest bounds their overlap.
    """
    a, b = (
        front.select("shingle", *(F.col(c).alias(f"{new}{end}") for c, new in (("doc_id", ""), ("n", "n_"), ("group", "group_"), ("left", "left_"))))
        for end in ("a", "b")
    )
    return a.join(b, "shingle").filter(
        (F.col("a") < F.col("b"))
        & (F.col("group_a") != F.col("group_b"))
        & _admissible(percent)
        & ((100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b")))
    )


def _tile_links(front: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among documents that share a shingle with very many others.

    They are dealt into blocks, and each two blocks meet in one task.  So rows grow with
    documents times blocks, not with pairs.
    """
    kind = sets.schema["doc_id"].dataType.simpleString()
    blocks = F.ceil(F.col("docs") / BLOCK).cast("int")
    dealt = front.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id"
    )
    return (
        tiles.join(sets, "doc_id").groupBy("shingle", "low", "high").applyInArrow(_compare_all(percent), f"a {kind}, b {kind}").distinct()
    )


def _compare_all(percent: int):
    """Links that connect all similar documents of a tile: one less than each group has members."""

    def run(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in tile.column("shingles").combine_chunks()]
        sizes = np.array([len(x) for x in sets])
        n = len(sets)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        doc = np.repeat(np.arange(n), sizes)
        shared = times[column] > 1
        doc, column = doc[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        doc, column = doc[order], column[order]
        common = np.zeros((n, n), dtype=np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
            a, b = np.searchsorted(column, [start, start + 1024])
            held = np.zeros((n, 1024), dtype=np.float32)
            held[doc[a:b], column[a:b] - start] = 1
            common += held @ held.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        first = np.arange(n)
        while True:  # each takes the first document that its neighbours know of
            known = np.minimum(first, np.where(linked, first[None, :], n).min(axis=1))
            if (known == first).all():
                break
            first = known
        later = np.flatnonzero(first != np.arange(n))
        ids = tile.column("doc_id")
        return pa.table([ids.take(pa.array(first[later])), ids.take(pa.array(later))], ["a", "b"])

    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sets = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in batch.column("shingles")]
            docs = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(docs)), pa.array(np.concatenate(sets))], ["doc_id", "shingle"]
            )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` of which one of each near-duplicate group stays.

    Null and empty texts and rows without a ``doc_id`` always stay.  Of several texts under
    one id, each is judged alone.
    """
    return drop_rows(docs, lambda rows: near_duplicate_groups(rows, width, percent).filter("not kept"), named_only=True)
