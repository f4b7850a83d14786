"""Removing long byte strings that occur more than once in a corpus.

A suffix array over all bytes of a large corpus cannot be sorted in one place,
and need not be: two equal strings of ``LENGTH`` bytes have the same smallest
hash among their ``GRAM``-byte grams, at the same offset.  So only suffixes that
start at such anchors, about one in 180, are compared, and only with those of
the same gram.

The suffixes of one gram are sorted with their common-prefix lengths, and a
stack scan lists the intervals of the array that share a prefix: the nodes of
its interval tree, each a repeat with all its occurrences.  Sorting the same
occurrences by what stands before them tells how far each extends to the left
within a node; an extension differs between occurrences where the repeat is
maximal.  What reaches ``LENGTH`` in both directions together is removed.

Equal surroundings of an anchor are merged before any of this, so thousands of
copies of a passage count as one.  Grams with more than ``GROUP`` different
surroundings are not sorted in one task; their windows are hashed and counted
across the cluster instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged
from equilens.llm.text_arrays import prefix_sums, span_hashes, utf8

LENGTH = 400
GRAM = 32
GROUP = 20_000
#: Bytes of a text that are hashed at once.
SEGMENT = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray) -> list[np.ndarray]:
    """Anchors of a text: gram hash, hash of the surroundings, anchor, and their start and end.

    The surroundings are the union of all ``LENGTH``-byte windows that choose
    this anchor.
    """
    found = []
    for start in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
        part = data[start : start + SEGMENT + LENGTH - 1]
        sums = prefix_sums(part)
        n, reach = len(part) - GRAM + 1, LENGTH - GRAM + 1
        grams = span_hashes(sums, np.arange(n), np.arange(GRAM, n + GRAM))
        # Low bits hold the place, so the leftmost of equal hashes is the least.
        keys = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64)
        blocks = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
        blocks[:n] = keys
        blocks = blocks.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1 : n]
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: n - reach + 1]
        chosen = (np.minimum(ahead, behind) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.concatenate([first[1:], [len(chosen)]]) - 1
        at, stop = chosen[first], last + LENGTH
        found.append([grams[at], span_hashes(sums, first, stop), at + start, first + start, stop + start])
    if not found:
        return [np.zeros(0, np.int64)] * 5
    return [np.concatenate(x).astype(np.int64, copy=False) for x in zip(*found, strict=True)]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("gram", "around", "at", "low", "high")
    for batch in batches:
        for start in range(0, batch.num_rows, 256):  # bounds the size of the lists
            part = batch.slice(start, 256)
            columns = [anchors(utf8(text)) for text in part.column("text")]
            offsets = np.concatenate([[0], np.cumsum([len(c[0]) for c in columns])]).astype("int32")
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate([c[i] for c in columns])) for i in range(5)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text_hash"), *lists], names=["id", "text_hash", *names])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after the wanted anchors of each document."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist(), strict=True):
            data = utf8(text).tobytes()
            yield pa.RecordBatch.from_pylist(
                [
                    {"gram": w["gram"], "around": w["around"], "copies": w["copies"],
                     "before": data[w["low"] : w["at"]], "after": data[w["at"] : w["high"]]}
                    for w in wanted
                ],
                schema=_SURROUNDINGS,
            )


_SURROUNDINGS = pa.schema(
    [("gram", pa.int64()), ("around", pa.int64()), ("copies", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]
)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differs = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differs.argmax())


def _sorted_prefixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and the common prefix of each with the one before it."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shared = [0, *(common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False))]
    return np.array(order), np.array(shared)


def intervals(shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The nodes (depth, first, end) of the common-prefix interval tree, by a stack scan."""
    stack = [(0, 0)]
    for i, depth in enumerate([*shared[1:].tolist(), 0], 1):
        first = i - 1
        while stack[-1][0] > depth:
            deep, first = stack.pop()
            yield deep, first, i
        if stack[-1][0] < depth:
            stack.append((depth, first))


def repeats_at(before: list[bytes], after: list[bytes]) -> list[set[tuple[int, int]]]:
    """For each occurrence of one anchor, the repeated ranges around it, relative to the anchor."""
    found: list[set[tuple[int, int]]] = [set() for _ in before]
    right, shared = _sorted_prefixes(after)
    left, shared_left = _sorted_prefixes([b[::-1] for b in before])
    rank = np.empty(len(left), dtype=np.int64)
    rank[left] = np.arange(len(left))
    for depth, first, end in intervals(shared):
        ranks = np.sort(rank[right[first:end]])
        # How far neighbours in the order of what stands before agree.
        agree = np.minimum.reduceat(shared_left[: ranks[-1] + 1], ranks[:-1] + 1)
        reach = np.maximum(np.concatenate([[0], agree]), np.concatenate([agree, [0]]))
        for r in np.flatnonzero(reach + depth >= LENGTH):
            found[left[ranks[r]]].add((-int(reach[r]), depth))
    return found


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges for all surroundings; rows come sorted by gram, so one group is held at a time."""

    def solved(rows: list[dict]) -> list[dict]:
        before, after = [r["before"] for r in rows], [r["after"] for r in rows]
        found = repeats_at(before, after) if len(rows) > 1 else [set()]
        for row, ranges in zip(rows, found, strict=True):
            if row["copies"] > 1:
                ranges.add((-len(row["before"]), len(row["after"])))
        return [
            {"gram": r["gram"], "around": r["around"], "ranges": [{"start": a, "end": b} for a, b in x]}
            for r, x in zip(rows, found, strict=True) if x
        ]

    group: list[dict] = []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if group and group[0]["gram"] != row["gram"]:
                out += solved(group)
                group = []
            group.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=_RANGES)
    if group:
        yield pa.RecordBatch.from_pylist(solved(group), schema=_RANGES)


_RANGES = pa.schema(
    [("gram", pa.int64()), ("around", pa.int64()), ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)
_RANGES_SQL = "gram bigint, around bigint, ranges array<struct<start:bigint,end:bigint>>"


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of the surroundings."""
    for batch in batches:
        for row in batch.to_pylist():
            sums = prefix_sums(np.frombuffer(row["before"] + row["after"], np.uint8))
            starts = np.arange(len(sums) - LENGTH)
            hashes = span_hashes(sums, starts, starts + LENGTH).view(np.int64)
            n = len(starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row[c])) for c in ("gram", "around", "copies")]
                + [pa.array(hashes), pa.array(starts - len(row["before"]))],
                names=["gram", "around", "copies", "window", "start"],
            )


def _counted_windows(surroundings: DataFrame) -> DataFrame:
    """The ranges of ``_repeated`` for grams of any number of surroundings, by counting windows."""
    windows = surroundings.transform(mapped, _windows, "gram bigint, around bigint, copies bigint, window bigint, start bigint")
    twice = windows.groupBy("gram", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("gram", "window")
    each = F.struct(F.col("start"), (F.col("start") + LENGTH).alias("end"))
    return windows.join(twice, ["gram", "window"]).groupBy("gram", "around").agg(F.collect_list(each).alias("ranges"))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
            data = utf8(text)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if ranges:
                np.add.at(change, [r["start"] for r in ranges], 1)
                np.add.at(change, [r["end"] for r in ranges], -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            kept = data[~gone].tobytes()
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        values = list(zip(*rows, strict=True)) or [()] * 5
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(v, k) for v, k in zip(values, kinds, strict=True))], names=["id", *names]
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of strings that also start anywhere else.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the bytes that are
    left, and ``kept_text``, those bytes as text without letters cut in half.
    Null texts count as empty; texts under ``LENGTH`` bytes stay as they are.
    Repeated rows are copies of each other and lose all that is long enough.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    id_type = named.schema["id"].dataType.simpleString()
    lists = ", ".join(f"{c} array<bigint>" for c in ("gram", "around", "at", "low", "high"))
    places = staged(named.transform(mapped, _anchored, f"id {id_type}, text_hash bigint, {lists}"), "anchors").select(
        "id", "text_hash", F.explode(F.arrays_zip("gram", "around", "at", "low", "high")).alias("a")
    ).select("id", "text_hash", "a.*")
    often = places.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    shared = staged(places.join(often, "gram"), "shared-anchors")

    # One occurrence stands for all with the same surroundings.
    one = F.struct("id", "text_hash", "at", "low", "high")
    merged = staged(shared.groupBy("gram", "around").agg(F.min(one).alias("o"), F.count(F.lit(1)).alias("copies")), "surroundings")
    kinds = merged.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"))
    alone = merged.join(kinds.where("kinds = 1"), "gram").select(
        "gram", "around",
        F.array(F.struct((F.col("o.low") - F.col("o.at")).alias("start"), (F.col("o.high") - F.col("o.at")).alias("end"))).alias("ranges"),
    )

    def same(a: str, b: str) -> Column:
        return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))

    wanted = (
        merged.join(kinds.where("kinds > 1").select("gram"), "gram")
        .groupBy("o.id", "o.text_hash")
        .agg(F.collect_list(F.struct("gram", "around", "copies", "o.at", "o.low", "o.high")).alias("wanted"))
    )
    cut = "gram bigint, around bigint, copies bigint, before binary, after binary"
    surroundings = staged(
        named.alias("d").join(wanted.alias("w"), same("d", "w")).select("d.text", "wanted").transform(mapped, _cut, cut)
        .dropDuplicates(["gram", "around"]),
        "surrounding-bytes",
    )
    crowded = kinds.where(F.col("kinds") > GROUP).select("gram")
    sorted_groups = surroundings.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    ranges = alone.unionByName(sorted_groups.transform(mapped, _repeated, _RANGES_SQL))
    if not crowded.isEmpty():
        ranges = ranges.unionByName(_counted_windows(surroundings.join(crowded, "gram")))
    placed = (
        shared.join(staged(ranges, "repeats"), ["gram", "around"])
        .select("id", "text_hash", "at", F.explode("ranges").alias("r"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct((F.col("at") + F.col("r.start")).alias("start"), (F.col("at") + F.col("r.end")).alias("end"))).alias("ranges"))
    )
    result = f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string"
    return (
        named.alias("d").join(placed.alias("p"), same("d", "p"), "left").select("d.id", "d.text", "ranges")
        .transform(mapped, _removed, result)
        .withColumnRenamed("id", id_col)
    )
