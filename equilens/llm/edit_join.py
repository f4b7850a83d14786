"""Lines that are equal but for a few edits, across all documents.

An edit inserts, deletes or replaces one symbol.  Lines that are short, or of few
words, are compared letter by letter, and lines of some words word by word; a
line can be both, and one way is enough.  How many edits are allowed depends
on the shorter of two lines:

=======  ===================================  ========================
symbols  lines                                edits
=======  ===================================  ========================
letters  under 80 letters or under 8 words    1; 2 from 20, 3 from 30
words    8 words or more                      1; 2 from 40, 3 from 60
=======  ===================================  ========================

Lines of fewer than 12 letters are only compared for equality: an edit makes
another word of them.

Two lines within ``edits`` edits of each other share a piece: cut one into
``edits + 1`` segments, and at least one segment appears unchanged in the other,
near its own place.  So each line is stored under its segments, and looked up
by those of its substrings that could be a segment of a line as long or a
little shorter.  No pair within the allowed edits is missed, wherever its edits
are.  Lines that meet are first told apart by their profiles, where an edit
changes two bits at most; the others are confirmed with a bit-parallel edit distance.

Identical lines are merged first, so a line that a third of all documents share
is joined once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import SPACES, mapped, staged
from equilens.llm.dart_minhash import components
from equilens.llm.text_arrays import mixed, prefix_sums, span_hashes, word_spans

#: Lines with fewer letters are only compared for equality.
MIN_CHARS = 12
#: Lines from this length on are compared by words alone, if they have ``MIN_WORDS``.
LONG = 80
MIN_WORDS = 8
#: One edit is allowed for so many symbols of the shorter line, but one at least and ``MAX_EDITS`` at most.
CHARS_PER_EDIT = 10
WORDS_PER_EDIT = 20
MAX_EDITS = 3
#: Up to so many line ids (8 MB) are sent to all executors; more are joined by a shuffle of the texts.
BROADCAST_LINES = 1_000_000
#: No line is as long.
ENDLESS = 1 << 40


def within(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether ``a`` can be turned into ``b`` with at most ``edits`` insertions, deletions or substitutions."""
    if abs(len(a) - len(b)) > edits:
        return False
    start, end = 0, min(len(a), len(b))
    step = end
    while step:  # skip the common beginning
        if a[start : start + step] == b[start : start + step] and start + step <= end:
            start += step
        else:
            step //= 2
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if max(len(a), len(b)) <= edits:
        return True
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return len(b) <= edits
    places: dict[object, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    # Bit i of up (down): the distance grows (shrinks) from the first i letters of a to one more.
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = every, 0, len(a)
    for left, letter in zip(range(len(b) - 1, -1, -1), b, strict=True):
        at = places.get(letter, 0)
        level = at | down
        same = ((at & up) + up ^ up) | level
        grows, shrinks = down | every & ~(same | up), up & same
        distance += bool(grows & last) - bool(shrinks & last)
        if distance - left > edits:
            return False
        grows, shrinks = (grows << 1 | 1) & every, shrinks << 1 & every
        up, down = shrinks | every & ~(level | grows), grows & level
    return distance <= edits


def _segment(length: np.ndarray, i: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``i`` of lines of a length; later segments take the rest."""
    short = length // (edits + 1)
    longer = length % (edits + 1)
    start = i * short + np.maximum(0, i - (edits + 1 - longer))
    return start, short + (i >= edits + 1 - longer)


def allowed_edits(size: int, per_edit: int) -> int:
    """Edits that a line of so many symbols may be away from one that is as long or longer."""
    return min(max(1, size // per_edit), MAX_EDITS)


def size_classes(shortest: int, per_edit: int) -> list[tuple[int, int, int]]:
    """(edits, least size, greatest size) of the lines with the same number of allowed edits."""
    starts = [shortest, *(per_edit * n for n in range(2, MAX_EDITS + 1)), ENDLESS]
    return [(n + 1, starts[n], starts[n + 1] - 1) for n in range(MAX_EDITS)]


def segment_keys(
    symbols: np.ndarray, size: np.ndarray, ids: np.ndarray, classes: list[tuple[int, int, int]]
) -> Iterator[pa.RecordBatch]:
    """The rows of ``SegmentKeys`` for lines of ``size`` symbols each, which follow each other in ``symbols``."""
    begin = np.cumsum(size) - size
    sums = prefix_sums(symbols)
    bits = np.int32(1) << (mixed(symbols) % np.uint64(31)).astype(np.int32)
    profiles = np.bitwise_xor.reduceat(bits, begin)
    for edits, shortest, longest in classes:
        own = np.flatnonzero((size >= shortest) & (size <= longest + edits))
        for i in range(edits + 1):
            for shorter in range(edits + 1):
                other = size[own] - shorter
                start, length = _segment(other, i, edits)
                # What precedes and follows a segment can hold so many edits only.
                low = max(-i, shorter - (edits - i))
                high = min(i, shorter + (edits - i))
                for shift in range(low, high + 1):
                    at = start + shift
                    use = (other >= shortest) & (other <= longest) & (at >= 0) & (at + length <= size[own])
                    lines, first = own[use], (begin[own] + at)[use]
                    name = (other * (edits + 1) + i)[use].astype(np.uint64)
                    keys = mixed(span_hashes(sums, first, first + length[use]) + name).view(np.int64)
                    stored = np.full(len(keys), shorter == 0 and shift == 0, dtype=np.int8)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(ids[lines]), pa.array(profiles[lines]), pa.array(stored)],
                        names=["key", "line_id", "profile", "stored"],
                    )


def word_symbols(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all lines, in order, and how many each line has."""
    raw = [x.encode("utf-8", "surrogatepass") for x in lines]
    data = np.frombuffer(b"\n".join(raw), dtype=np.uint8)
    starts, ends = word_spans(data)
    line_ends = np.cumsum([len(x) + 1 for x in raw])
    return span_hashes(prefix_sums(data), starts, ends), np.diff(np.searchsorted(starts, line_ends), prepend=0)


def letter_symbols(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all lines, in order, and how many each line has."""
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return points.astype(np.uint64), np.array([len(x) for x in lines], dtype=np.int64)


@dataclass(frozen=True)
class SegmentKeys:
    """Emits (key, line_id, profile, stored) rows: where a line looks others up, and is itself stored if ``stored`` is 1.

    With ``edits``, all lines are compared by letters.
    """

    edits: int | None = None

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                found = pa.Table.from_batches(list(self.keys(part)), NO_KEYS.schema).combine_chunks()
                yield from found.to_batches()

    def keys(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lines = batch.column("line").to_pylist()
        ids = batch.column("line_id").to_numpy()
        letters = np.array([len(x) for x in lines], dtype=np.int64)
        by_letters = letters >= MIN_CHARS
        if self.edits is None:
            symbols, words = word_symbols(lines)
            by_letters &= (letters < LONG) | (words < MIN_WORDS)
            if (words >= MIN_WORDS).any():
                some = words > 0
                yield from segment_keys(symbols, words[some], ids[some], size_classes(MIN_WORDS, WORDS_PER_EDIT))
        if by_letters.any():
            classes = [(self.edits, MIN_CHARS, ENDLESS)] if self.edits else size_classes(MIN_CHARS, CHARS_PER_EDIT)
            yield from segment_keys(*letter_symbols([lines[i] for i in np.flatnonzero(by_letters)]), ids[by_letters], classes)


NO_KEYS = pa.table({"key": pa.array([], pa.int64()), "line_id": pa.array([], pa.int64()), "profile": pa.array([], pa.int32()), "stored": pa.array([], pa.int8())})


def nearly_equal(a: str, b: str) -> bool:
    """Whether two lines are within the edits allowed for their letters or for their words."""
    words_a, words_b = ([w for w in re.split(SPACES, x) if w] for x in (a, b))
    fewer = min(len(words_a), len(words_b))
    if fewer >= MIN_WORDS and within(words_a, words_b, allowed_edits(fewer, WORDS_PER_EDIT)):
        return True
    by_letters = all(len(x) >= MIN_CHARS and (len(x) < LONG or len(w) < MIN_WORDS) for x, w in ((a, words_a), (b, words_b)))
    return by_letters and within(a, b, allowed_edits(min(len(a), len(b)), CHARS_PER_EDIT))


def distances(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The edit distance of each line in ``a`` to the one at its place in ``b``, or more than ``MAX_EDITS`` if it is more.

    The lines follow each other in ``a`` and ``b`` and have more than ``MAX_EDITS``
    symbols.  All pairs advance together, one symbol of ``b`` at a time.  Each keeps
    one column of the distance table in the highest bits of two integers, as
    steps up and down.  The columns slide along the diagonal: what is further from it
    than ``MAX_EDITS`` cannot matter.
    """
    found = np.full(len(size_a), MAX_EDITS + 1)
    able = np.flatnonzero(np.abs(size_a - size_b) <= MAX_EDITS)
    able = able[np.argsort(-size_b[able], kind="stable")]  # those that end first are last
    if not len(able):
        return found
    from_a, from_b = (np.cumsum(size_a) - size_a)[able], (np.cumsum(size_b) - size_b)[able]
    size_a, size_b = size_a[able], size_b[able]
    band, one = 2 * MAX_EDITS + 1, np.uint64(1)
    nearby = np.zeros((band, len(able)), dtype=np.uint64)  # symbols of a around the diagonal
    known = np.zeros((band, len(able)), dtype=bool)
    for i in range(MAX_EDITS):
        nearby[i], known[i] = a[from_a + i], True
    up = np.full(len(able), ((1 << MAX_EDITS + 1) - 1) << (63 - MAX_EDITS), dtype=np.uint64)
    down = np.zeros(len(able), dtype=np.uint64)
    distance = np.full(len(able), MAX_EDITS)
    running = np.searchsorted(-size_b, -np.arange(size_b[0]), side="left")
    for j, n in enumerate(running):
        ahead = j + MAX_EDITS
        known[ahead % band, :n] = ahead < size_a[:n]
        nearby[ahead % band, :n] = a[np.minimum(from_a[:n] + ahead, len(a) - 1)]
        places = one << (63 - (ahead - np.arange(band)) % band).astype(np.uint64)
        equal = (nearby[:, :n] == b[from_b[:n] + j]) & known[:, :n]
        equal = np.bitwise_or.reduce(np.where(equal, places[:, None], np.uint64(0)), axis=0)
        u, d = up[:n], down[:n]
        level = (((equal & u) + u) ^ u) | equal | d
        grows, shrinks = d | ~(level | u), level & u
        # Follow the lower edge of the band to the last symbol of a, then that symbol's row.
        past = j - (size_a[:n] - MAX_EDITS)
        row = (62 - np.maximum(past, 0)).astype(np.uint64)
        along = ((grows >> row) & one).astype(np.int64) - ((shrinks >> row) & one).astype(np.int64)
        distance[:n] += np.where(past < 0, 1 - (level >> np.uint64(63)).astype(np.int64), along)
        up[:n] = shrinks | ~((level >> one) | grows)
        down[:n] = (level >> one) & grows
    found[able] = distance
    return found


def _picked(symbols: np.ndarray, size: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return symbols[np.repeat(use, size)], size[use]


def nearly_equal_pairs(a: list[str], b: list[str]) -> np.ndarray:
    """``nearly_equal`` for many pairs at once."""
    (symbols_a, words_a), (symbols_b, words_b) = word_symbols(a), word_symbols(b)
    fewer = np.minimum(words_a, words_b)
    near = fewer >= MIN_WORDS
    allowed = np.clip(fewer[near] // WORDS_PER_EDIT, 1, MAX_EDITS)
    near[near] = distances(*_picked(symbols_a, words_a, near), *_picked(symbols_b, words_b, near)) <= allowed
    letters_a, letters_b = (np.array([len(x) for x in lines], dtype=np.int64) for lines in (a, b))
    rest = ~near & (np.minimum(letters_a, letters_b) >= MIN_CHARS)
    for letters, words in ((letters_a, words_a), (letters_b, words_b)):
        rest &= (letters < LONG) | (words < MIN_WORDS)
    some = np.flatnonzero(rest)
    allowed = np.clip(np.minimum(letters_a, letters_b)[some] // CHARS_PER_EDIT, 1, MAX_EDITS)
    near[some] = distances(*letter_symbols([a[i] for i in some]), *letter_symbols([b[i] for i in some])) <= allowed
    return near


@dataclass(frozen=True)
class Verifier:
    edits: int | None = None

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                a, b = part.column("line_a").to_pylist(), part.column("line_b").to_pylist()
                near = [within(x, y, self.edits) for x, y in zip(a, b, strict=True)] if self.edits else nearly_equal_pairs(a, b)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def similar_lines(lines: DataFrame, edits: int | None = None) -> DataFrame:
    """Pairs (a, b) of different lines (line_id, line) that are ``nearly_equal``; with a number, within so many edits of letters."""
    keys = lines.transform(mapped, SegmentKeys(edits), "key bigint, line_id bigint, profile int, stored tinyint").repartition("key")
    x, y = keys.alias("x"), keys.alias("y")
    # Both sides are the same rows, shuffled once; a pair of stored lines is taken in one order.
    looked_up = (F.col("x.stored") > F.col("y.stored")) & (F.col("x.line_id") != F.col("y.line_id"))
    both_stored = (F.col("x.stored") + F.col("y.stored") == 2) & (F.col("x.line_id") < F.col("y.line_id"))
    alike = F.bit_count(F.col("x.profile").bitwiseXOR(F.col("y.profile"))) <= 2 * (edits or MAX_EDITS)
    pairs = staged(
        x.join(y, F.col("x.key") == F.col("y.key")).where((looked_up | both_stored) & alike)
        .select(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b")).distinct(),
        "line-pairs",
    )
    # Texts are not shuffled for the sake of a few.
    needed = staged(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "lines-in-pairs")
    if needed.count() <= BROADCAST_LINES:
        needed = F.broadcast(needed)
    texts = staged(lines.join(needed, "line_id", "left_semi"), "line-texts")
    return (
        pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b")), "b")
        .transform(mapped, Verifier(edits), "a bigint, b bigint")
    )


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int | None = None) -> DataFrame:
    """Every line that has a word, with its class of nearly equal lines.

    Returns the document's id, ``line_no`` (from 0), ``class_id``, ``n_links``
    (different lines that ``similar_lines`` finds for this one) and ``kept``, true for
    one line of each class, the first by document id and place.  Classes join lines
    that are linked directly or through others.  Null texts and blank lines
    give no rows.  Of repeated documents, one keeps its lines.
    """
    split = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
    split = split.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line_id", F.xxhash64("line"))
    places = staged(split.select("id", "line_no", "line_id", F.monotonically_increasing_id().alias("row")), "line-places")
    lines = staged(split.groupBy("line_id").agg(F.first("line").alias("line")), "lines")
    links = staged(similar_lines(lines, edits), "line-links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("line_id")).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_links"))
    classes = components(links).join(degrees.withColumnRenamed("line_id", "node"), "node").withColumnRenamed("node", "line_id")
    classed = staged(
        places.join(classes, "line_id", "left").select(
            "id", "line_no", "row", F.coalesce("class", "line_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
        ),
        "line-classes",
    )
    first = classed.groupBy("class_id").agg(F.min(F.struct("id", "line_no", "row")).alias("first"))
    return classed.join(first, "class_id").select(
        F.col("id").alias(id_col), "line_no", "class_id", "n_links", (F.col("row") == F.col("first.row")).alias("kept")
    )
