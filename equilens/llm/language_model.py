"""A word-pair language model with weights learnt by deleted interpolation.

The probability of a word after another mixes three estimates: how often it followed
that word, how often it occurred at all, and one over the vocabulary.  How much each
counts depends on how frequent the context is.  These weights come from expectation
maximisation on held-out counts: texts of every eighth block are scored with their own
counts taken away, so that the rest of the corpus has to explain them.

Texts are packed into blocks of bounded size.  A block sends each of its different
words and pairs once, with its local count, to the task that adds them up, and gets
back what the other blocks counted.  So a word that fills a third of the corpus costs
no more than one entry a block, and all counts cover all texts.

Words are what the spaces leave, lower-cased from A to Z; each text closes with an end
mark, which counts as a word.  A null text is an empty one.  Repeated rows count as
often as they occur, and each gets its score.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged
from equilens.llm.text_arrays import mixed, utf8, word_hashes

BLOCK_BYTES = 4 << 20
#: The counts of so many blocks are added up in one task.
BLOCKS_A_PART = 4
#: One block in so many teaches the weights, and the first of every task.
TEACHING = 8
#: Ratios of estimates are put together when they differ by less than this part of a doubling.
STEPS = 4
START, END = np.uint64(2), np.uint64(4)


def _packed(docs: DataFrame) -> DataFrame:
    """Blocks of texts: the ids, whether each is learnt from, and the compressed texts."""
    id_type = docs.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, number = [], 0, 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in table["text"]]
            lists = [pa.array([table[name].to_pylist()], pa.list_(table[name].type)) for name in ("id", "learnt")]
            lengths = pa.array([[len(x) for x in texts]], pa.list_(pa.int64()))
            packed = pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary())
            names = ["id", "learnt", "length", "texts", "teaches"]
            return pa.RecordBatch.from_arrays([*lists, lengths, packed, pa.array([number % TEACHING == 0])], names)

        for batch in batches:
            sizes = np.cumsum([len(utf8(x)) for x in batch["text"]])
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES - size, side="right")))
                rows.append(batch.slice(start, end - start))
                size, start = size + sizes[end - 1] - before, end
                if size >= BLOCK_BYTES or start < len(batch):
                    yield block()
                    rows, size, number = [], 0, number + 1
        if rows:
            yield block()

    schema = f"id array<{id_type}>, learnt array<boolean>, length array<bigint>, texts binary, teaches boolean"
    blocks = mapped(docs, pack, schema).withColumn("block", F.monotonically_increasing_id())
    return staged(blocks, "model-blocks")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i] for name in batch.schema.names}


class _Block:
    """The words and pairs of a block's texts, as positions in its sorted list of different ones."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        data = np.frombuffer(zstandard.decompress(row["texts"].as_py()), dtype=np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        texts = np.split(data, np.cumsum(row["length"].as_py())[:-1])
        found = [np.append(word_hashes(text) & ~np.uint64(7), END) for text in texts]
        self.sizes = np.array([len(x) for x in found])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learnt = np.array(row["learnt"].as_py(), dtype=bool)
        words = np.concatenate(found)
        before = np.roll(words, 1)
        before[self.starts] = START
        pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)  # words are even, pairs odd
        self.grams = np.concatenate([words, pairs])
        self.different, self.place = np.unique(self.grams, return_inverse=True)
        weight = np.tile(np.repeat(self.learnt, self.sizes), 2)
        self.counts = np.bincount(self.place, weights=weight, minlength=len(self.different)).astype(np.int64)

    def context(self, words: np.ndarray, texts: np.ndarray | int) -> np.ndarray:
        """Of counts of words, those of the word before; ``texts`` before the first."""
        before = np.roll(words, 1)
        before[self.starts] = texts
        return before

    def own(self) -> np.ndarray:
        """How often each word or pair occurs in its own text."""
        text = np.tile(np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes), 2)
        _, place, counts = np.unique(mixed(self.grams + mixed(text + np.uint64(1))), return_inverse=True, return_counts=True)
        return counts[place]


def _shrunk(values: np.ndarray) -> bytes:
    """Whole numbers with their bytes put together by rank, compressed."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _restored(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def _counts_elsewhere(blocks: DataFrame) -> DataFrame:
    """What each block does not know: the counts of its words and pairs in all others.

    Also returns, once for each part of the vocabulary, how many different learnt
    words are in it and how often they occur.
    """
    parts = math.ceil(blocks.count() / BLOCKS_A_PART) or 1
    edges = np.array([part * 2**64 // parts for part in range(1, parts)], dtype=np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            cuts = np.searchsorted(block.different, edges)
            grams = [_shrunk(np.diff(x, prepend=np.uint64(0))) for x in np.split(block.different, cuts)]
            counts = [_shrunk(x) for x in np.split(block.counts, cuts)]
            names = pa.array([row["block"].as_py()] * parts, pa.int64())
            columns = [pa.array(range(parts), pa.int32()), names, pa.array(grams, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "grams", "counts"])

    def add(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(_restored(x, np.uint64), dtype=np.uint64) for x in table["grams"].to_pylist()]
        counts = np.concatenate([_restored(x, np.int64) for x in table["counts"].to_pylist()])
        different, place = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(place, weights=counts, minlength=len(different)).astype(np.int64)
        elsewhere = np.split(total[place] - counts, np.cumsum([len(x) for x in grams])[:-1])
        learnt = total[(different % 2 == 0) & (total > 0)]
        rest = [None] * (len(grams) - 1)
        return pa.table(
            {
                "block": table["block"],
                "part": table["part"],
                "elsewhere": pa.array([_shrunk(x) for x in elsewhere], pa.binary()),
                "vocabulary": pa.array([len(learnt), *rest], pa.int64()),
                "tokens": pa.array([int(learnt.sum()), *rest], pa.int64()),
            }
        )

    asked = mapped(blocks, ask, "part int, block bigint, grams binary, counts binary")
    answers = "block bigint, part int, elsewhere binary, vocabulary bigint, tokens bigint"
    return staged(asked.groupBy("part").applyInArrow(add, answers), "model-counts")


def _context_class(counts: np.ndarray) -> np.ndarray:
    """Contexts by frequency: never seen, once, twice or three times, up to seven times, ..."""
    return np.frexp(counts.astype(np.float64))[1]


def _ratio(part: np.ndarray, whole: np.ndarray | float) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=np.broadcast_to(whole, len(part)) > 0)


def learn_weights(held_out: list[tuple[int, int | None, int | None, int]], passes: int = 100) -> np.ndarray:
    """Weights of the pair, the word and the even estimate for each class of contexts.

    ``held_out`` counts the words of each class by how many steps of a ratio the pair
    and the word estimate exceed the even one; null where an estimate is zero.
    """
    weights = np.full((65, 3), 1 / 3)
    if held_out:
        kind = np.array([row[0] for row in held_out])
        n = np.array([row[3] for row in held_out], dtype=np.float64)
        odds = np.array([[0 if x is None else 2 ** (x / STEPS) for x in row[1:3]] + [1] for row in held_out])
        for _ in range(passes):
            shares = weights[kind] * odds
            shares *= (n / shares.sum(axis=1))[:, None]
            expected = np.full((65, 3), 1 / 3)  # one word shared evenly keeps every weight above zero
            np.add.at(expected, kind, shares)
            weights = expected / expected.sum(axis=1, keepdims=True)
    weights[0] = [0, *weights[0, 1:] / weights[0, 1:].sum()]  # nothing has followed an unseen context
    return weights


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each text under a model of those for which ``learns`` is true.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that the learnt texts have),
    ``train_tokens`` (all learnt tokens), ``base_score`` (single words, half an
    occurrence added to each) and ``score`` (the interpolated model).
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(learns, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    blocks = _packed(docs)
    answers = _counts_elsewhere(blocks)
    sizes = answers.agg(F.coalesce(F.sum("vocabulary"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    vocabulary, tokens = sizes
    gathered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "elsewhere"))).alias("answers"))
    informed = blocks.join(gathered.select("block", F.col("answers.elsewhere").alias("elsewhere")), "block")

    def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Block, np.ndarray, int]]:
        """Each block with its ids, the corpus counts of its words and pairs in order, and of learnt texts."""
        for row in _rows(batches):
            block = _Block(row)
            totals = block.counts + np.concatenate([_restored(x, np.int64) for x in row["elsewhere"].as_py()])
            yield row["id"].values, block, totals[block.place], int(totals[np.searchsorted(block.different, END)])

    def hold_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, counts, texts in with_counts(batches):
            words, pairs = np.split(counts - block.own(), 2)
            before = block.context(words, texts - 1)
            rest = np.repeat(tokens - block.sizes, block.sizes)
            words, pairs, before, rest = (x[np.repeat(block.learnt, block.sizes)] for x in (words, pairs, before, rest))
            with np.errstate(divide="ignore"):
                steps = [np.round(STEPS * np.log2(_ratio(x, y) * (vocabulary + 1))) for x, y in ((pairs, before), (words, rest))]
            keys = np.stack([_context_class(before), *(np.where(np.isfinite(x), x, -9999) for x in steps)]).astype(np.int32)
            cells, n = np.unique(keys, axis=1, return_counts=True)
            columns = [pa.array(x, mask=x == -9999) for x in cells]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["context", "pair", "word", "n"])

    counted = mapped(informed.where("teaches"), hold_out, "context int, pair int, word int, n bigint")
    # As many rows as there are classes and steps, however large the corpus.
    weights = learn_weights(list(map(tuple, counted.groupBy("context", "pair", "word").agg(F.sum("n")).collect())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block, counts, texts in with_counts(batches):
            words, pairs = np.split(counts, 2)
            before = block.context(words, texts)
            weight = weights[_context_class(before)].T
            mixture = weight[0] * _ratio(pairs, before) + weight[1] * _ratio(words, tokens) + weight[2] / (vocabulary + 1)
            base = (words + 0.5) / (tokens + 0.5 * (vocabulary + 1))
            sums = [np.add.reduceat(x, block.starts) for x in ((words > 0).astype(np.int64), np.log10(base), np.log10(mixture))]
            yield pa.RecordBatch.from_arrays([ids, pa.array(block.sizes), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    scores = mapped(informed, score, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scores.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
