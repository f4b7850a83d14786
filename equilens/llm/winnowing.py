"""Benchmark passages in training documents, found by winnowed fingerprints.

A document is contaminated when it repeats a window of ``WINDOW`` consecutive
words of a benchmark item.  Instead of joining on every window, both sides keep
fingerprints only: the smallest hash among the ``WINDOW - GRAM + 1`` runs of
``GRAM`` words in each window.  Equal windows have equal minima, so every shared
window is found, while neighbouring windows mostly share their minimum and few
fingerprints have to be joined.  Each hit is then extended to the whole windows
around it and confirmed on their words.

Items shorter than a window count as one window of their own length.  All steps
are DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import let, shingle_hashes, staged

WINDOW = 10
GRAM = 5
#: What separates words: every ASCII character but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """The words of a text as written; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def item_words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; null gives none."""
    return split_words(F.translate(text, UPPER, LOWER))


def window_minima(word_array: Column, length: int) -> Column:
    """The fingerprint of each window of ``length`` words: the least of its gram hashes.

    Words are hashed in lower case throughout, which equal windows survive.
    """
    gram = min(GRAM, length)
    hashes = F.transform(word_array, lambda w: F.xxhash64(F.lower(w)))
    grams = hashes if gram == 1 else shingle_hashes(hashes, gram)
    reach = length - gram
    if not reach:
        return grams
    return let(
        grams,
        lambda g: F.transform(
            F.slice(g, 1, F.greatest(F.size(g) - reach, F.lit(0))),
            lambda x, i: F.least(x, *[F.get(g, i + j) for j in range(1, reach + 1)]),
        ),
    )


def _windows(word_array: Column, length: int) -> Column:
    """(start, fingerprint, words) of each window of ``length`` words."""
    return let(
        word_array,
        lambda w: F.transform(
            window_minima(w, length),
            lambda f, i: F.struct(
                i.cast("long").alias("start"), f.alias("fingerprint"), F.array_join(F.slice(w, i + 1, length), " ").alias("window")
            ),
        ),
    )


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of the benchmark: length, fingerprint, window, and the items that hold it."""
    parts = items.select(F.col(id_col).cast("string").alias("item"), item_words(F.col(text_col)).alias("w"))
    # One branch a length keeps each expression's hashes for that length only.
    by_length = F.when(F.size("w") >= WINDOW, _windows(F.col("w"), WINDOW))
    for n in range(1, WINDOW):
        by_length = by_length.when(F.size("w") == n, _windows(F.col("w"), n))
    return (
        parts.select("item", F.least(F.size("w"), F.lit(WINDOW)).alias("length"), F.explode(by_length).alias("x"))
        .groupBy("length", "x.fingerprint", "x.window")
        .agg(F.collect_set("item").alias("items"))
    )


def _covered(starts: Column) -> Column:
    """Number of words in the union of (start, length) runs, sorted by start."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"],
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Words, hit words and items found, for every document.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside
    any occurrence of a benchmark window), ``n_items``, ``items_sha256`` (of the
    comma-joined ids of those items, sorted as strings) and ``contaminated``.
    Null or empty texts, on either side, have no words and match nothing; so
    does an empty benchmark.  Items with the same id count once, null ids not
    at all.  Repeated document rows each get their own result.
    """
    windows = staged(item_windows(items, item_id_col, item_text_col), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most WINDOW values
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))

    words = split_words(F.col("text"))
    blank = F.sha2(F.lit(""), 256)
    if not lengths:
        return named.select(
            F.col("id").alias(id_col),
            F.size(words).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_hit"),
            F.lit(0).cast("long").alias("n_items"),
            blank.alias("items_sha256"),
            F.lit(False).alias("contaminated"),
        )

    def same(a: str, b: str) -> Column:
        return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & F.col(f"{a}.text_hash").eqNullSafe(F.col(f"{b}.text_hash"))

    # Which documents share a fingerprint with the benchmark, and which ones.
    prints = F.array(
        *[
            F.struct(F.lit(n).alias("length"), F.array_distinct(window_minima(words, n)).alias("prints"))
            for n in lengths
        ]
    )
    known = windows.select("length", "fingerprint").distinct()
    hits = staged(
        named.select("id", "text_hash", F.explode(prints).alias("x"))
        .select("id", "text_hash", "x.length", F.explode("x.prints").alias("fingerprint"))
        .join(known, ["length", "fingerprint"])
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("length", "fingerprint")).alias("hits")),
        "fingerprint-hits",
    )

    # Extend the hits of those documents to whole windows and compare the words.
    marked = (
        named.alias("d").join(hits.alias("h"), same("d", "h"))
        .select("d.id", "d.text_hash", item_words(F.col("d.text")).alias("w"), "hits")
    )

    def extended(n: int) -> Column:
        length = F.lit(n).alias("length")
        near = F.filter(
            _windows(F.col("w"), n),
            lambda x: F.array_contains("hits", F.struct(length, x["fingerprint"].alias("fingerprint"))),
        )
        return F.transform(near, lambda x: F.struct(length, x["start"].alias("start"), x["window"].alias("window")))

    candidates = F.flatten(F.array(*[extended(n) for n in lengths]))
    found = (
        marked.select("id", "text_hash", F.explode(candidates).alias("x"))
        .select("id", "text_hash", "x.*")
        .join(windows.select("length", "window", "items"), ["length", "window"])
        .groupBy("id", "text_hash")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("starts"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("id", "text_hash", _covered(F.col("starts")).alias("n_hit"), "items")
    )
    return (
        named.select("id", "text_hash", F.size(words).cast("long").alias("n_words")).alias("d")
        .join(found.alias("f"), same("d", "f"), "left")
        .select(
            F.col("d.id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce(F.sha2(F.array_join("items", ","), 256), blank).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )
