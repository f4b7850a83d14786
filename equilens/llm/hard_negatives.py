"""Hard negatives: rows of another label that lie close to an anchor, but not too close.

Each anchor has its nearest rows of the same label as positives.  A row of another
label is a hard negative for a positive if its score (the inner product with the
anchor) is within a band below the positive's.  All searches are exact.

The method shares one sorted list of candidates among similar anchors.  Anchors are
clustered by direction.  For a cluster, no candidate's score can exceed the product
of the lengths and the cosine of the angle that is left between the candidate and
the cluster's widest member.  Candidates are sorted by this bound once; every
member walks down the list and stops as soon as its worst kept score beats the
bound of all that follows.

Candidates are dealt into shards of bounded size, one to a task.  The anchors, a
small part of all rows, are sent to every shard and read as a stream, so a task
holds one shard and one block of anchors at a time.  Only the best rows of each
shard leave it.

Rows with a null id, label or vector or with a null or non-finite component take no
part.  Missing components of shorter vectors count as zero.  Anchors of a repeated
id are one anchor; an anchor is never paired with rows of its own id.  Equal scores
are in order of id.  Scores are exact as long as they stay below 2 ** 53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged

SHARD_ROWS = 1 << 17
BLOCK_ANCHORS = 1 << 10
#: Cluster centres are fitted on this many anchors, chosen by a hash of their id.
SAMPLE_ANCHORS = 10_000
CLUSTERS = 64


def _matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Scaled whole components, one row for each vector, padded with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), max(lengths, default=0)))
    inside = np.arange(rows.shape[1]) < lengths[:, None]
    rows[inside] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    # Single precision holds whole numbers below 2 ** 24.
    return rows.astype(np.float32) if np.abs(rows).max(initial=0) < 1 << 24 else rows


def _widened(rows: np.ndarray, width: int) -> np.ndarray:
    return rows if rows.shape[1] == width else np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64))


def _directions(rows: np.ndarray) -> np.ndarray:
    lengths = _lengths(rows)[:, None]
    return rows / np.where(lengths > 0, lengths, 1)


def _centres(rows: np.ndarray, clusters: int, passes: int = 8) -> np.ndarray:
    """Cluster centres on the unit sphere, by repeated averaging."""
    units = _directions(rows)
    centres = units[:: max(1, math.ceil(len(units) / clusters))]
    for _ in range(passes):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(sums.any(axis=1, keepdims=True), _directions(sums), centres)
    return centres


class _Best:
    """The best ``k`` candidates found so far for each band of each member."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self.low, self.high, self.k = low, high, k
        self.floor = low.copy()  # no lower score can be kept any more
        self.band = np.zeros(0, np.int64)
        self.score = np.zeros(0)
        self.row = np.zeros(0, np.int64)

    def add(self, members: np.ndarray, scores: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates that may belong to any band of their member."""
        bands = self.low.shape[1]
        fits = (scores[:, None] >= self.floor[members]) & (scores[:, None] <= self.high[members])
        found, band = np.nonzero(fits)
        band = np.concatenate([self.band, members[found] * bands + band])
        score = np.concatenate([self.score, scores[found]])
        row = np.concatenate([self.row, rows[found]])
        order = np.lexsort((ids[row], -score, band))
        band, score, row = band[order], score[order], row[order]
        starts = np.flatnonzero(np.r_[True, band[1:] != band[:-1]]) if len(band) else np.zeros(0, np.int64)
        rank = np.arange(len(band)) - np.repeat(starts, np.diff(np.r_[starts, len(band)]))
        last = rank == self.k - 1
        self.floor.reshape(-1)[band[last]] = score[last]
        kept = rank < self.k
        self.band, self.score, self.row = band[kept], score[kept], row[kept]


def _walk(shard: dict, block: dict, k: int, same_label: bool) -> _Best:
    """Walk a shard's candidates in order of their bound for one block of anchors."""
    width = max(shard["rows"].shape[1], block["rows"].shape[1])
    anchors, candidates = _widened(block["rows"], width), _widened(shard["rows"], width)
    norms, lengths = _lengths(anchors), _lengths(candidates)
    units = _directions(anchors)
    centre = _directions(units.sum(axis=0, keepdims=True))[0]
    reach = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centre / np.where(lengths > 0, lengths, 1), -1, 1))
    # The margin outweighs the rounding of angles.
    bounds = lengths * np.cos(np.maximum(angles - reach, 0)) + 1e-5 * lengths.max(initial=0)
    order = np.argsort(-bounds)
    # Sums of whole products that stay below 2 ** 24 are exact in single precision.
    exact = np.float32 if norms.max() * lengths.max(initial=0) < 1 << 24 else np.float64
    anchors = anchors.astype(exact, copy=False)

    best = _Best(block["low"], block["high"], k)
    walking, at, step = np.arange(len(anchors)), 0, 1 << 10
    while at < len(order):
        # An equal score can still win by its id.
        reachable = np.minimum(norms[:, None] * bounds[order[at]], best.high)
        walking = walking[(best.floor <= reachable).any(axis=1)[walking]]
        if not len(walking):
            break
        rows = order[at : at + step]
        scores = anchors[walking] @ candidates[rows].astype(exact, copy=False).T
        floor, high = best.floor[walking].min(axis=1), best.high[walking].max(axis=1)
        member, column = np.nonzero((scores >= floor[:, None]) & (scores <= high[:, None]))
        score, member, row = scores[member, column].astype(np.float64), walking[member], rows[column]
        fits = (block["labels"][member] == shard["labels"][row]) == same_label
        fits &= block["ids"][member] != shard["ids"][row]
        best.add(member[fits], score[fits], row[fits], shard["ids"])
        at, step = at + step, min(2 * step, 1 << 13)
    return best


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """The rows of each shard and cluster, those of anchors in blocks of bounded size."""
    run, key, size = [], None, 0
    for batch in batches:
        shard, cluster = (batch[c].fill_null(-1).to_numpy(zero_copy_only=False) for c in ("shard", "cluster"))
        cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (cluster[1:] != cluster[:-1])) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(shard)]):
            while start < end:
                new = (int(shard[start]), int(cluster[start]))
                if run and (new != key or (new[1] >= 0 and size == BLOCK_ANCHORS)):
                    yield *key, pa.Table.from_batches(run)
                    run, size = [], 0
                taken = end - start if new[1] < 0 else min(end - start, BLOCK_ANCHORS - size)
                run.append(batch.slice(start, taken))
                key, size, start = new, size + taken, start + taken
    if run:
        yield *key, pa.Table.from_batches(run)


def _best_in_shards(candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """The best ``k`` candidates of every shard for each band of each anchor.

    ``anchors`` has the columns of candidates, a ``cluster``, and the lowest and the
    highest scores of its bands, ``low`` and ``high``.
    """
    shards = max(math.ceil(candidates.count() / SHARD_ROWS), candidates.sparkSession.sparkContext.defaultParallelism)
    dealt = candidates.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "label", "vector")
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), *anchors.columns)
    # Nulls sort first: a task reads its candidates, then the anchors cluster by cluster.
    parts = dealt.unionByName(sent, allowMissingColumns=True).repartition(shards, "shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, candidates = None, {}
        for shard, cluster, table in _runs(batches):
            rows = {"ids": table["id"].to_numpy(), "labels": table["label"].to_numpy()}
            rows["rows"] = _matrix(table["vector"].combine_chunks(), scale)
            if cluster < 0:
                held, candidates = shard, rows
            elif held == shard:  # else there is nothing to find
                for side in ("low", "high"):
                    rows[side] = np.array(table[side].to_pylist(), dtype=np.float64)
                best = _walk(candidates, rows, k, same_label)
                member, band = np.divmod(best.band, rows["low"].shape[1])
                found = [rows["ids"][member], band.astype(np.int32), candidates["ids"][best.row], best.score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor_id", "band", "id", "score"])

    ordered = parts.sortWithinPartitions("shard", F.col("cluster").asc_nulls_first())
    return mapped(ordered, search, "anchor_id bigint, band int, id bigint, score bigint")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each band of each anchor, with their rank."""
    best_first = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _clustered(anchors: DataFrame, scale: int) -> DataFrame:
    """Anchors with the number of the cluster whose direction is nearest."""
    sample = anchors.orderBy(F.xxhash64("id")).limit(SAMPLE_ANCHORS).select("vector").toArrow()["vector"]
    centres = _centres(_matrix(sample.combine_chunks(), scale), CLUSTERS) if len(sample) else np.zeros((1, 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], scale)
            width = max(rows.shape[1], centres.shape[1])
            nearest = np.argmax(_widened(rows, width) @ _widened(centres, width).T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], [*batch.schema.names, "cluster"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    return staged(mapped(anchors, assign, f"{types}, cluster int"), "negatives-anchors")


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` for each of the first ``positives`` of every anchor.

    ``is_anchor`` is a condition on ``rows``.  Components are compared as
    ``floor(scale * x)``.  A negative's score lies between the percentages ``band``
    of the positive's score, ends included.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; a positive without negatives has
    no row.
    """
    candidates = (
        rows.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.col(label_col).cast("bigint").alias("label"),
            F.col(vector_col).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .where("id is not null and label is not null and vector is not null")
        .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)))
    )
    anchors = candidates.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = _clustered(anchors.select("id", "row.*"), scale)
    candidates = candidates.drop("is_anchor")

    any_score = [F.array(F.lit(edge)).alias(side) for side, edge in (("low", -math.inf), ("high", math.inf))]
    nearest = _first(_best_in_shards(candidates, anchors.select("*", *any_score), positives, True, scale), positives)
    chosen = staged(
        nearest.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "negatives-positives",
    )
    # Whole scores between the two percentages; an anchor with fewer positives has bands that hold none.
    low = F.ceil(band[0] * F.col("positive_score") / 100).cast("double")
    high = F.floor(band[1] * F.col("positive_score") / 100).cast("double")
    edges = chosen.groupBy(F.col("anchor_id").alias("id")).pivot("band", list(range(positives))).agg(F.first(low).alias("low"), F.first(high).alias("high"))
    seeking = anchors.join(edges, "id").select(
        *anchors.columns,
        F.array(*[F.coalesce(F.col(f"{i}_low"), F.lit(math.inf)) for i in range(positives)]).alias("low"),
        F.array(*[F.coalesce(F.col(f"{i}_high"), F.lit(-math.inf)) for i in range(positives)]).alias("high"),
    )
    found = _first(_best_in_shards(candidates, seeking, negatives, False, scale), negatives)
    return found.join(chosen, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
