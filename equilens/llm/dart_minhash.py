"""Near-duplicate documents, found with weighted minwise signatures.

A document is a bag of five-word shingles, weighted by how often each occurs,
and two documents are near duplicates when their weighted Jaccard similarity is
at least ``SIMILARITY``.

Signatures are made by throwing darts.  Every shingle owns a region as large as
its weight; darts land in regions at times and coordinates that follow from
hashes alone, so equal regions of two documents receive the same darts.  The
earliest dart of each coordinate is the signature.  Only early darts are
thrown, a number that depends on the signature's length and hardly on the
document's.

Documents that agree in a whole band of coordinates meet in a bucket.  Buckets
can hold a large share of the corpus, so they are never expanded into pairs:
each round compares their members with a few leaders, skips members that are
already in the leader's class, and retires the leaders.  Comparisons use the
full shingle bags.  The number of leaders grows until every bucket is settled,
so every pair that shares a bucket is linked or told apart.  Those that meet
most others lead first: an original is nearer to its copies than they are to
each other, so large groups join within a round or two.

What is left in a large bucket are documents that resemble each other, but too
little.  A sketch, one bit of each of many darts, tells most of them apart
without their bags.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged, text_key
from equilens.llm.text_arrays import mixed, shingles, utf8, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 1 - (1 - 0.8 ** 6) ** 28 = 0.9998 of the pairs at the threshold share a band.
BANDS, ROWS = 28, 6
#: Bits of a sketch.  Pairs at the threshold differ in a tenth of them on average,
#: and in more than ``MAX_DIFFERENT`` in fewer than 1 of 100,000 cases.
SKETCH_BITS = 1024
MAX_DIFFERENT = 146


def regions(data: np.ndarray) -> np.ndarray:
    """The unit regions of a document: one for each occurrence of each shingle, sorted."""
    found = np.sort(shingles(word_hashes(data), SHINGLE_WORDS))
    first = np.concatenate([[True], found[1:] != found[:-1]]) if len(found) else np.zeros(0, bool)
    if first.all():
        return found
    at = np.arange(len(found))
    copy = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.sort(np.where(first, found, mixed(found + copy.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))))


def signature(cells: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, for at least one region.

    Each region receives one dart in every unit of time; its hash gives the
    moment and the coordinate.
    """
    until = size * (math.log(size) + 3) / len(cells)
    while True:
        turns = np.arange(math.ceil(until), dtype=np.uint64)
        darts = mixed((cells[:, None] + (turns + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)).ravel())
        times = (np.tile(turns << np.uint64(32), len(cells))) | (darts >> np.uint64(32))
        early = times < np.uint64(int(until * 2**32))
        darts, times = darts[early], times[early]
        darts = darts[np.argsort(times)[::-1]]  # the earliest is written last
        where = ((darts & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        earliest = np.zeros(size, dtype=np.uint64)
        hit = np.zeros(size, dtype=bool)
        earliest[where], hit[where] = darts, True
        if hit.all():
            return earliest
        until *= 2


def band_keys(data: np.ndarray) -> np.ndarray | None:
    cells = regions(data)
    if not len(cells):
        return None
    bands = signature(cells).reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        total = mixed(total * np.uint64(31) + bands[:, row])
    return total.view(np.int64)


def sketch(cells: np.ndarray) -> np.ndarray:
    """One bit of each dart of a long signature, packed into 64-bit integers."""
    bits = (signature(cells, SKETCH_BITS) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits).view(np.int64)


def _different_bits(a: str, b: str) -> Column:
    return sum(
        (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0)
    )


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [band_keys(utf8(text)) for text in batch.column("text")]
        columns = [batch.column(n) for n in ("id", "row", "text_hash", "text_hash2")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(keys, pa.list_(pa.int64()))], names=["id", "row", "text_hash", "text_hash2", "bands"]
        )


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [regions(utf8(text)) for text in batch.column("text")]
        bags = [(c >> np.uint64(32)).astype("<u4").tobytes() for c in cells]
        sketches = [sketch(c) for c in cells]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(bags, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            names=["node", "bag", "sketch"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("bag_a"), batch.column("bag_b"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype="<u4") for x in (a, b))
            if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep.append(common >= SIMILARITY * (len(both) - common) - 1e-9)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))


def components(links: DataFrame) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b); the class is its least node.

    Every node points at the least node it knows of; in each round it learns
    what its neighbours point at, and then follows its own pointer.
    """
    edges = staged(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("class")), "labels")
    while True:
        heard = (
            edges.join(labels, edges.b == labels.node)
            .groupBy("a").agg(F.min("class").alias("heard"))
            .join(labels.withColumnRenamed("node", "a"), "a")
            .select(F.col("a").alias("node"), F.least("heard", "class").alias("next"), "class")
        )
        pointers = labels.select(F.col("node").alias("next"), F.col("class").alias("beyond"))
        stepped = staged(
            heard.join(pointers, "next", "left")
            .select("node", F.least("next", F.coalesce("beyond", "next")).alias("class"), (F.col("next") != F.col("class")).alias("moved")),
            "labels",
        )
        labels = stepped.select("node", "class")
        if stepped.where("moved").isEmpty():
            return labels


def link_classes(members: DataFrame, bags: DataFrame) -> DataFrame:
    """(node, class) for the members (bucket, size, node) of all buckets, by comparing their ``bags``."""
    classes = members.groupBy("node").agg(F.sum("size").alias("meets")).withColumn("class", F.col("node"))
    sketches = staged(
        bags.select("node", "sketch").join(members.groupBy("node").agg(F.collect_list("bucket").alias("buckets")), "node"), "sketches"
    )
    leaders = 1
    # A first look at some buckets joins most of a large group; the others then have little left to compare.
    scouted = 7
    while True:
        known = members.select("bucket", "node").join(classes, "node")
        open_buckets = (
            known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        )
        known = staged(known.join(open_buckets.select("bucket"), "bucket").join(sketches, "node"), "open-buckets")
        if known.isEmpty():
            return classes.select("node", "class")
        tried = known.where(F.pmod("bucket", F.lit(scouted)) == 0)
        order = Window.partitionBy("bucket").orderBy(F.desc("meets"), "node")
        leading = staged(
            tried.select("*", F.row_number().over(order).alias("place")).where(F.col("place") <= leaders).drop("place"),
            "leaders",
        )
        # Near copies share most of their buckets, but each pair is compared once: in the first bucket that one of
        # them leads, and not where the leader has left a common bucket before.  The order of members is the same
        # everywhere, so of two leaders the later one is the member.
        still = known.groupBy("node").agg(F.collect_list("bucket").alias("still"))
        leads = leading.groupBy("node").agg(F.collect_list("bucket").alias("leads")).join(still, "node")
        later = (F.col("m.meets") < F.col("l.meets")) | ((F.col("m.meets") == F.col("l.meets")) & (F.col("m.node") > F.col("l.node")))
        met = F.arrays_overlap("m.buckets", F.array_except("l.buckets", "l.still"))
        pairs = (
            tried.alias("m").join(leading.join(leads, "node").alias("l"), "bucket")
            .where((F.col("m.class") != F.col("l.class")) & later & (_different_bits("m.sketch", "l.sketch") <= MAX_DIFFERENT))
            .where((F.col("bucket") == F.array_min(F.array_intersect("m.buckets", "l.leads"))) & ~met)
            .select(F.least("m.node", "l.node").alias("a"), F.greatest("m.node", "l.node").alias("b"))
        )
        links = staged(
            pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b")
            .transform(mapped, _similar, "a bigint, b bigint"),
            "similar",
        )
        if not links.isEmpty():
            of_a = classes.select(F.col("node").alias("a"), F.col("class").alias("class_a"))
            of_b = classes.select(F.col("node").alias("b"), F.col("class").alias("class_b"))
            joined = links.join(of_a, "a").join(of_b, "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
            merged = components(joined).select(F.col("node").alias("class"), F.col("class").alias("into"))
            classes = staged(
                classes.join(merged, "class", "left").select("node", "meets", F.coalesce("into", "class").alias("class")),
                "classes",
            )
        members = known.select("bucket", "node").join(leading.select("bucket", "node"), ["bucket", "node"], "left_anti")
        leaders, scouted = (leaders * 16 if scouted == 1 else leaders), 1


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row with the class of near duplicates it belongs to.

    Returns the id, ``row`` (a number that names the input row), ``class_id``
    (the least id of the class), ``class_size`` (rows in the class) and
    ``keeper``, true for one row of each class.  Classes join all documents
    that are linked directly or through others; identical texts are always in
    one class.  Null texts count as empty, so they are alike.  Texts of fewer
    than five words are compared as one shingle.  Null and repeated ids are
    rows like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"), *text_key(text))
    id_type = source.schema["id"].dataType.simpleString()
    signed = staged(
        source.select("*", F.monotonically_increasing_id().alias("row")).transform(
            mapped,
            _signed, f"id {id_type}, row bigint, text_hash bigint, text_hash2 bigint, bands array<bigint>"
        ),
        "signatures",
    )
    key = ["text_hash", "text_hash2"]
    # One node for each different text.
    texts = staged(
        signed.groupBy(*key).agg(
            F.min("row").alias("node"), F.min_by("id", "row").alias("id"), F.first("bands").alias("bands")
        ),
        "texts",
    )
    placed = texts.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = staged(placed.join(shared, "bucket"), "buckets")
    compared = members.select("node").distinct().join(texts, "node")
    bags = staged(
        source.alias("s")
        .join(
            compared.alias("t"),
            F.col("s.id").eqNullSafe(F.col("t.id"))
            & (F.col("s.text_hash") == F.col("t.text_hash"))
            & (F.col("s.text_hash2") == F.col("t.text_hash2")),
        )
        .select("node", "s.text")
        .transform(mapped, _bags, "node bigint, bag binary, sketch array<bigint>")
        .dropDuplicates(["node"]),
        "bags",
    )
    classes = link_classes(members, bags)
    labelled = texts.join(classes, "node", "left").select(*key, F.coalesce("class", "node").alias("class"))
    rows = staged(signed.select("id", "row", *key).join(labelled, key).select("id", "row", "class"), "classes")
    groups = rows.groupBy("class").agg(
        F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"), F.min("row").alias("first_row")
    )
    return rows.join(groups, "class").select(
        F.col("id").alias(id_col), "row", "class_id", "class_size", (F.col("row") == F.col("first_row")).alias("keeper")
    )
