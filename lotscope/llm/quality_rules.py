"""Quality rules: plain text statistics and the perplexity under an n-gram model.

The model is counted with Spark over all different texts: one modified Kneser-Ney model of
four bytes for each language.  Every byte value counts as itself, in any script.  The
probabilities are fitted as tables in Spark, and a large model is used in parts: each part
gives the texts their sums over its own n-grams.  For each language a lower and an upper
limit follow from the spread of the perplexity over its different texts; texts outside are
rejected.  Copies count once in both, so a text that is repeated often does not set the norm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotscope.llm.texts import NOT_SPACE, Slice, arrow_map, byte_table, drop_rows, mix, slices
from lotscope.sources.tables import run_folder

ORDER = 4
#: Different bytes.
_BYTES = 256
_BREAK = 10

#: Stands for a null language.
UNNAMED = ""
#: Bytes of models that the scoring tasks get at once; more are taken in turns.
MODEL_BYTES = 64_000_000
_ENTRY_BYTES = 8
#: N-grams that a counting task holds before it adds them up.
_WAITING = 3_000_000

#: Least distance of the quartiles of the log perplexity, for languages whose texts are few
#: or nearly alike.
LEAST_SPREAD = 0.01

_SYMBOLS = byte_table(b"#*$%&|<>")
_NOT_BREAK = ~byte_table(b"\n")


def ngram_keys(part: Slice) -> np.ndarray:
    """For every byte, the byte and those before it, as one number.

    Every text is preceded by line breaks.
    """
    keys = part.data.astype(np.uint32)
    starts = part.bounds[:-1][part.bounds[:-1] < part.bounds[1:]]
    for back in range(1, ORDER):
        before = np.full(len(keys), _BREAK, dtype=np.uint32)
        before[back:] = part.data[:-back]
        for i in range(back):
            at = starts + i
            before[at[at < len(keys)]] = _BREAK
        keys |= before << np.uint32(8 * back)
    return keys


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language, added up over many texts."""
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    waiting = 0
    for batch in batches:
        for part in slices(batch.column("text")):
            languages = batch.column("lang").slice(part.first, part.n).fill_null(UNNAMED).dictionary_encode()
            keys = ngram_keys(part)
            of_byte = np.repeat(languages.indices.to_numpy(), np.diff(part.bounds))
            for i, name in enumerate(languages.dictionary.to_pylist()):
                counted = np.unique(keys[of_byte == i], return_counts=True)
                found.setdefault(name, []).append(counted)
                waiting += len(counted[0])
            if waiting > _WAITING:
                yield from _counted(found)
                found, waiting = {}, 0
    yield from _counted(found)


def _counted(found: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    for name, lists in found.items():
        keys, which = np.unique(np.concatenate([keys for keys, _ in lists]), return_inverse=True)
        counts = np.bincount(which, weights=np.concatenate([n for _, n in lists])).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)],
            ["model", "ngram", "n"],
        )


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney ``chance`` of the last byte of each ``ngram`` after the others.

    The highest order has its counts ``n``, the lower ones the numbers of different bytes
    before them.  Three discounts for counts of 1, 2 and more follow from the counts of
    counts of each ``model``.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND(F.lit(_BYTES**order - 1)).alias("ngram")
        levels.append(levels[-1].groupBy("model", shorter).agg(F.count(F.lit(1)).alias("n")))
    # At most one row for each next byte.
    context = Window.partitionBy("model", F.shiftright("ngram", 8))
    times = [F.greatest(F.count_if(F.col("n") == i), F.lit(1)) for i in range(1, 5)]
    rest = times[0] / (times[0] + 2 * times[1])
    chances = None
    for order, level in enumerate(reversed(levels), 1):
        cuts = level.groupBy("model").agg(
            F.array(
                *(
                    F.greatest(F.lit(0.05), F.least(i - (i + 1) * rest * times[i] / times[i - 1], F.lit(i - 0.05)))
                    for i in (1, 2, 3)
                )
            ).alias("cuts")
        )
        rows = (
            level.join(F.broadcast(cuts), "model")
            .withColumn("cut", F.element_at("cuts", F.least("n", F.lit(3)).cast("int")))
            .select(
                "model",
                "ngram",
                F.col("ngram").bitwiseAND(F.lit(_BYTES ** (order - 1) - 1)).alias("shorter"),
                ((F.col("n") - F.col("cut")) / F.sum("n").over(context)).alias("own"),
                (F.sum("cut").over(context) / F.sum("n").over(context)).alias("spare"),
            )
        )
        if chances is None:
            rows = rows.withColumn("below", F.lit(1 / _BYTES))
        else:
            below = chances.select("model", F.col("ngram").alias("shorter"), F.col("chance").alias("below"))
            rows = rows.join(below, ["model", "shorter"])
        chances = rows.select("model", "ngram", (F.col("own") + F.col("spare") * F.col("below")).alias("chance"))
    return chances


def train_language_models(docs: DataFrame, part_bytes: int = MODEL_BYTES) -> DataFrame:
    """The log probabilities (base 10) of all n-grams of each language, over all different texts.

    A model of over ``part_bytes`` has several parts of about the same size.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "quality")
    counted = arrow_map(docs.select("lang", "text").distinct(), _count_ngrams, "model string, ngram long, n long")
    counted.groupBy("model", "ngram").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    parts = counts.groupBy("model").agg(F.ceil(F.count(F.lit(1)) * _ENTRY_BYTES / part_bytes).alias("parts"))
    kneser_ney(counts).join(F.broadcast(parts), "model").select(
        "model",
        F.pmod(F.xxhash64("ngram"), "parts").cast("int").alias("part"),
        "ngram",
        F.log10("chance").cast("float").alias("log"),
    ).write.parquet(f"{path}/models")
    return spark.read.parquet(f"{path}/models")


def model_groups(fitted: DataFrame, limit: int = MODEL_BYTES) -> list[list[tuple[str, int]]]:
    """Languages and parts of their models that have about ``limit`` bytes together; one at least."""
    groups: list[list[tuple[str, int]]] = [[]]
    filled = 0
    for name, part, n in sorted(tuple(r) for r in fitted.groupBy("model", "part").count().collect()):
        if groups[-1] and filled + n * _ENTRY_BYTES > limit:
            groups.append([])
            filled = 0
        groups[-1].append((name, part))
        filled += n * _ENTRY_BYTES
    return groups


def load_models(fitted: DataFrame, group: list[tuple[str, int]]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams of each language in the group, and their log probabilities."""
    if not group:
        return {}
    wanted = F.broadcast(fitted.sparkSession.createDataFrame(group, "model string, part int"))
    rows = fitted.join(wanted, ["model", "part"]).select("model", "ngram", "log").toArrow()
    names = rows["model"].combine_chunks().dictionary_encode()
    which, keys = names.indices.to_numpy(), rows["ngram"].to_numpy().astype(np.uint32)
    order = np.lexsort((keys, which))
    bounds = np.searchsorted(which[order], np.arange(len(names.dictionary) + 1))
    keys, logs = keys[order], rows["log"].to_numpy()[order]
    return {
        name: (keys[start:end], logs[start:end])
        for name, start, end in zip(names.dictionary.to_pylist(), bounds[:-1], bounds[1:])
    }


def log_perplexity(model: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> float:
    """What the n-grams in ``model`` add to the log perplexity of a text with ``keys``."""
    known, logs = model
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return -float(np.where(known[at] == keys, logs[at], 0).sum(dtype=np.float64)) / len(keys)


def repeated_words(part: Slice, doc: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per document, the words inside windows of three that occur twice or more in it."""
    if len(words) < 3:
        return np.zeros(part.n, dtype=np.int64)
    codes = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:]) + mix(doc[:-2].astype(np.uint64))
    whole = np.flatnonzero(doc[:-2] == doc[2:])
    _, which, times = np.unique(codes[whole], return_inverse=True, return_counts=True)
    again = whole[times[which] > 1]
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[again + i] = True
    return np.bincount(doc[covered], minlength=part.n)


def _measure(models: dict[str, tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                data, n = part.data, part.n
                starts, ends = part.spans(NOT_SPACE)
                doc = part.doc_of(starts)
                n_words = np.bincount(doc, minlength=n)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
                word_chars = np.bincount(doc, weights=points[ends] - points[starts], minlength=n).astype(np.int64)
                # Lines with a word; all but the first of equal ones repeat.
                line_starts, line_ends = part.spans(_NOT_BREAK)
                full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
                line_starts, line_ends = line_starts[full], line_ends[full]
                line_doc = part.doc_of(line_starts)
                codes = part.hashes(line_starts, line_ends) + mix(line_doc.astype(np.uint64))
                _, first = np.unique(codes, return_index=True)
                dup_lines = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[first], minlength=n)
                repeats = repeated_words(part, doc, part.hashes(starts, ends))
                languages = batch.column("lang").slice(part.first, n).fill_null(UNNAMED)
                coded = languages.dictionary_encode()
                names, of_doc = coded.dictionary.to_pylist(), coded.indices.to_numpy()
                keys = ngram_keys(part)
                logs = np.zeros(n)
                # Empty texts have no n-grams.
                for i in np.flatnonzero(np.diff(part.bounds) > 0).tolist():
                    logs[i] = log_perplexity(models[names[of_doc[i]]], keys[part.bounds[i] : part.bounds[i + 1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, n),
                        languages,
                        pa.array(part.hashes(part.bounds[:-1], part.bounds[1:]).view(np.int64)),
                        *(
                            pa.array(x.astype(np.int64))
                            for x in (n_words, word_chars, np.diff(symbols[part.bounds]), dup_lines, repeats)
                        ),
                        pa.array(logs),
                    ],
                    ["doc_id", "model", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity"],
                )

    return run


def quality_verdicts(docs: DataFrame, below: float = 5.0, above: float = 12.0) -> DataFrame:
    """Text statistics, perplexity and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  ``base_failed`` marks texts with
    fewer than 50 words or with over half of their words in repeated windows of three.
    Others are kept if they have no more symbols than words and their log perplexity is at most ``below`` quartile distances under
    the first and ``above`` over the third quartile of their language, both taken over the
    different texts that did not fail.  The upper limit is wide, as passages in another language
    raise the perplexity of good texts.  Null
    and empty texts fail; texts without a language are judged among themselves; rows with
    null or repeated ids are judged like all others.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(
        "doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    fitted = train_language_models(docs)
    first, *later = model_groups(fitted)
    path = run_folder(spark, "quality")
    language = F.coalesce("lang", F.lit(UNNAMED))
    # The first turn also takes languages whose texts are all empty, which have no model.
    others = sorted({name for group in later for name, _ in group} - {name for name, _ in first})
    turns = [(first, docs.filter(~language.isin(others)) if others else docs)]
    turns += [(group, docs.filter(language.isin([name for name, _ in group]))) for group in later]
    for turn, (group, rows) in enumerate(turns):
        # Each language is measured with the first part of its model; other parts add to its perplexity.
        begun = {name for earlier, _ in turns[:turn] for name, _ in earlier}
        arrow_map(
            rows,
            _measure(load_models(fitted, group)),
            f"doc_id {kind}, model string, text_hash long, n_words long, word_chars long, n_symbols long,"
            " n_dup_lines long, n_repeat_words long, log_perplexity double",
        ).withColumn(
            "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        ).withColumns({"turn": F.lit(turn), "added": F.col("model").isin(sorted(begun))}).write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    measures = stored.filter(~F.col("added")).drop("turn", "added")
    if len({name for group, _ in turns for name, _ in group}) < sum(len(group) for group, _ in turns):
        added = (
            stored.filter("added")
            .groupBy("model", "text_hash", "turn")
            .agg(F.max("log_perplexity").alias("more"))
            .groupBy("model", "text_hash")
            .agg(F.sum("more").alias("more"))
        )
        measures = (
            measures.join(added, ["model", "text_hash"], "left")
            .withColumn("log_perplexity", F.col("log_perplexity") + F.coalesce("more", F.lit(0.0)))
            .drop("more")
        )
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD))
    quartiles = (
        measures.filter(~F.col("base_failed"))
        .groupBy("model", "text_hash")
        .agg(F.max("log_perplexity").alias("log_perplexity"))
        .groupBy("model")
        .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("q"))
        .select(
            "model",
            (F.col("q")[0] - below * spread).alias("low"),
            (F.col("q")[1] + above * spread).alias("high"),
        )
    )
    # One row for each language.
    return measures.join(F.broadcast(quartiles), "model", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (
            ~F.col("base_failed")
            & (F.col("n_symbols") <= F.col("n_words"))
            & F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
        ).alias("kept"),
        F.pow(F.lit(10.0), "log_perplexity").alias("perplexity"),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns, each judged by its own text."""
    return drop_rows(docs, lambda rows: quality_verdicts(rows).filter("not kept"))
