"""Spelling variants: words one edit apart, grouped under their most frequent form.

The method is a similarity join on pivotal grams.  A word's bigrams are put in
order of how rare they are over the vocabulary.  Its *prefix* is its three rarest
bigrams, since one edit touches two at most; its *pivots* are the two disjoint
bigrams of the prefix that are rarest together, of which one edit leaves one whole.
A word is parted between its pivots: one edit leaves the head or the tail as it
was, with a pivot in it.  So if two words are one edit apart, the head or the tail
of one stands in the other, at a place that the edit can have moved by one letter
at most, and holds a bigram of the other's prefix.  Only such pairs are compared.

Words are counted before anything is joined, so a frequent word costs no more than
a rare one.  Texts that are null or empty have no words; repeated rows count as
often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged

#: Latin letters, with those of the Latin-1 block.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(
    docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, letters: str = LETTERS
) -> DataFrame:
    """Each word of the texts, lower-cased from A to Z, with its number of occurrences ``n``."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(letters), F.lit(0))
    long_enough = docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _two_pivots(prefix: list[tuple[int, str, int]]) -> tuple[int, int]:
    """The places of the two disjoint bigrams of a prefix that are rarest together.

    Goes through the bigrams by place and keeps the best first one that the next
    cannot overlap.
    """
    waiting, first, best = [], None, None
    for count, _, place in sorted(prefix, key=lambda g: g[2]):
        while waiting and waiting[0][1] <= place - 2:
            first = min(filter(None, (first, waiting.pop(0))))
        if first is not None:
            pair = (first[0] + count, first[1], place)
            best = pair if best is None else min(best, pair)
        waiting.append((count, place))
    return best[1], best[2]


def _signatures(words: DataFrame) -> DataFrame:
    """Of each word, the first and last place in its prefix, where its pivots part it, and its bigrams as bits."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("gram"))
    # At most the square of the number of letters, however many words there are.
    frequency = dict(grams.groupBy("gram").count().toPandas().itertuples(index=False))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch["word"].to_pylist():
                grams = sorted((frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
                # Bigrams that repeat the third rarest belong to the prefix too, wherever they stand.
                prefix = [g for g in grams if g[:2] <= grams[2][:2]]
                places = [g[2] for g in prefix]
                one, two = _two_pivots(prefix)
                bits = sum(1 << bit for bit in {(31 * ord(g[1][0]) + ord(g[1][1])) % 63 for g in grams})
                rows.append((word, min(places), max(places), min(max(len(word) // 2, one + 2), two), bits))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema({"word": pa.string(), "first": pa.int32(), "last": pa.int32(), "parted": pa.int32(), "bits": pa.int64()})
    return mapped(words.select("word"), sign, "word string, first int, last int, parted int, bits bigint")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of words that differ by one inserted, deleted or replaced letter.

    Both orders of a pair are given.  Words of fewer than four letters are near to none.
    """
    signed = staged(_signatures(words.where(F.char_length("word") >= 4)), "spelling-signatures")
    length = F.char_length("word")

    def head(end: Column, other: int = 0) -> Column:
        return F.struct(F.xxhash64(F.lit("head"), F.substring("word", F.lit(1), end)).alias("part"), (length - end + other).alias("rest"))

    def tail(start: Column, other: int = 0) -> Column:
        return F.struct(F.xxhash64(F.lit("tail"), F.substring("word", start + 1, length)).alias("part"), (start + other).alias("rest"))

    # One edit leaves the head or the tail of a parted word whole, and a pivot in it.
    parts = F.array(*[part(F.col("parted"), other) for part in (head, tail) for other in (-1, 0, 1)])
    probes = signed.select("word", "bits", F.explode(parts).alias("key")).select("word", "bits", "key.*")
    # A part of another word can only match if it holds a bigram of that word's prefix.
    holding = F.concat(
        F.transform(F.sequence(F.col("first") + 2, F.greatest(length - 1, F.col("first") + 2)), lambda end: head(end)),
        F.when(F.col("last") > 0, F.transform(F.sequence(F.lit(1), F.greatest("last", F.lit(1))), lambda start: tail(start))).otherwise(F.array()),
    )
    index = signed.select(F.col("word").alias("near"), F.col("bits").alias("near_bits"), F.explode(holding).alias("key"))
    index = index.select("near", "near_bits", "key.*")
    # One edit takes two bigrams away and adds two at most; this spares most comparisons.
    alike = F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= 4
    found = (
        probes.join(index, ["part", "rest"])
        .where(alike & (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "near")
    )
    return found.union(found.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms, by doubling the steps taken in each pass.

    A form is more frequent than its word, so chains end.
    """
    paths = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "spelling-roots")
    while not paths.where("open").isEmpty():
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        paths = staged(
            paths.join(onward, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open")
            ),
            "spelling-roots",
        )
    return paths.drop("open")


def spelling_groups(words: DataFrame, dominance: int = 2) -> DataFrame:
    """Which more frequent word each word is a variant of.

    ``words`` has a ``word`` and its count ``n``, as ``vocabulary`` returns them.  A
    word's ``form`` is the most frequent of the words one edit away (ties: the first
    in code-point order), if it is at least ``dominance`` (2 or more) times as
    frequent; ``root`` follows the forms to the last.  ``n_near`` counts the words
    one edit away.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more")
    words = staged(words.select("word", "n"), "spelling-words")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    )
    form_n = -F.col("best")["col1"]
    judged = staged(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(form_n >= dominance * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("to"),
        ).select("word", "n", "n_near", "to.form", "to.form_n"),
        "spelling-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
