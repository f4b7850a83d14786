"""Mixing sources to target weights with a low-discrepancy schedule.

The words of a source form a stream: its documents in a fixed shuffled order,
cut into blocks of equal length.  A schedule of slots decides which source
gives the next block.  Slot ``n`` takes the fractional part of ``n`` times the
golden ratio and looks up in which source's share of [0, 1) it falls; such
points spread evenly at every scale, so any stretch of the mix holds the
sources in nearly their target shares.  The ``r``-th slot of a source takes its
``r``-th block, starting over at the end of the stream, until its target is met.

All steps are joins, aggregates and windows.  Running sums are taken in two
steps, over a bounded part and over the parts, so a source that holds most of
the corpus is never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equilens.llm.common import staged, words
from equilens.operators.ordering import with_sequence

BLOCK_WORDS = 1024
#: Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names, null last.
WEIGHTS = (1, 2, 3)
#: How often a document may be repeated at most.
MAX_REPEATS = 3
#: Parts that the streams and the slots of a source are summed in.
STREAM_PARTS = 512
SLOT_PART = 1 << 16
#: Cells of [0, 1) through which points find their source with an equality join.
CELLS = 4096
GOLDEN = 0.6180339887498949


def _before(value: Column | str, *order: str, by: list[str]) -> Column:
    """Sum of ``value`` over the earlier rows of a window."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of the sources of ``sizes`` (source, source_size), with their order and weight.

    The words of all sources are shared out by weight; a source stops at
    ``MAX_REPEATS`` times its size and the rest is shared among the others.  The
    common level per unit of weight rises until no source changes side; each
    step needs two sums over the sources.
    """
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.col("source_no") % len(WEIGHTS) + 1).cast("int"))
    ordered = with_sequence(sizes, [F.asc_nulls_last("source")], "source_no")
    ordered = ordered.select("*", weight.alias("weight"), (F.col("source_size") * MAX_REPEATS).alias("most"))
    total = ordered.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while total:
        full = F.col("most") <= level * F.col("weight")
        capped, free = ordered.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        higher = (total - capped) / free if free else level
        if higher <= level:
            break
        level = higher
    target = F.least(F.col("most").cast("double"), F.lit(float(level)) * F.col("weight"))
    return ordered.select("source", "source_no", "weight", "source_size", target.alias("target"))


def document_stream(docs: DataFrame) -> DataFrame:
    """Give documents (source_no, order_key, size) their place ``first`` in their source's stream."""
    part = F.pmod(F.shiftright("order_key", 20), F.lit(STREAM_PARTS)).alias("part")
    parted = docs.select("*", part)
    totals = parted.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    starts = totals.select("source_no", "part", _before("words", "part", by=["source_no"]).alias("part_first"))
    inside = _before("size", "order_key", "row", by=["source_no", "part"])
    return (
        parted.select("*", inside.alias("inside"))
        .join(starts, ["source_no", "part"])
        .select(*docs.columns, (F.col("part_first") + F.col("inside")).alias("first"))
    )


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: slot, source_no, block, and how many ``words`` it may take from it.

    A source needs a known number of blocks to meet its target, and its share
    of [0, 1) is in proportion.  The few blocks by which the points miss that
    number are dropped from, or added at, the end.
    """
    need = F.floor(F.col("target") + 0.5)
    rounds = F.when(F.col("source_size") > 0, F.floor(need / F.col("source_size"))).otherwise(0)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    shares = targets.select(
        "source_no", "source_size", need.alias("need"), blocks.alias("blocks"),
        (rounds * blocks + F.ceil((need - rounds * F.col("source_size")) / BLOCK_WORDS)).alias("slots"),
    ).where("slots > 0")
    n_slots = shares.agg(F.sum("slots")).first()[0] or 0
    spans = with_sequence(shares, ["source_no"], "place")
    upto = _before("slots", "source_no", by=["chunk"])
    chunked = spans.withColumn("chunk", F.floor(F.col("place") / SLOT_PART))
    chunks = chunked.groupBy("chunk").agg(F.sum("slots").alias("all"))
    chunk_first = F.coalesce(
        F.sum("all").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    spans = chunked.withColumn("inside", upto).join(chunks.select("chunk", chunk_first.alias("chunk_first")), "chunk")
    low = (F.col("inside") + F.col("chunk_first")) / F.lit(max(n_slots, 1))
    high = (F.col("inside") + F.col("chunk_first") + F.col("slots")) / F.lit(max(n_slots, 1))
    spans = spans.select("source_no", low.alias("low"), high.alias("high"))
    cells = spans.select(
        "*", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")
    )
    spark = targets.sparkSession
    point = F.col("id") * F.lit(GOLDEN) - F.floor(F.col("id") * F.lit(GOLDEN))
    points = spark.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"))
    hits = staged(
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("point >= low and point < high")
        .select("slot", "source_no", F.floor(F.col("slot") / SLOT_PART).alias("part")),
        "mix-slots",
    )
    per_part = hits.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = per_part.select("source_no", "part", _before("n", "part", by=["source_no"]).alias("part_rank"))
    ranked = hits.join(earlier, ["source_no", "part"]).select(
        "slot", "source_no",
        (F.col("part_rank") + F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot")) - 1)
        .alias("rank"),
    )
    given = per_part.groupBy("source_no").agg(F.sum("n").alias("given"))
    missing = (
        shares.join(given, "source_no", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < slots")
        .select(
            F.lit(n_slots).cast("long").alias("slot"), "source_no",
            F.explode(F.sequence(F.col("given"), F.col("slots") - 1)).alias("rank"),
        )
    )
    turn = F.floor(F.col("rank") / F.col("blocks"))
    return (
        ranked.unionByName(missing)
        .join(shares, "source_no")
        .where("rank < slots")
        .select(
            "slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
            # The last turn ends where the target is met.
            (F.col("need") - turn * F.col("source_size")).alias("stop"),
        )
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> tuple[DataFrame, DataFrame]:
    """The mix of a corpus: its documents with their targets, and the segments it takes.

    The first table has one row per input row: ``row`` (a number that names
    it), the id, source, size in words, ``source_size``, ``target``.  The second
    has one row for each piece of a document in a slot: ``slot``, ``row``,
    ``from_word``, ``to_word``.

    Null and empty texts have size 0 and are never taken.  A null source is a
    source like others, last in order.  Documents are shuffled by a hash of id
    and text, so a second run gives the same mix.  Repeated rows each keep
    their own place.  An empty table gives empty results.
    """
    listed = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.size(words(F.col(text_col))).cast("long").alias("size"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("order_key"),
        ),
        "mix-sizes",
    )
    targets = staged(source_targets(listed.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    placed = listed.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "source_no", "source_size", "target"
    )
    stream = document_stream(placed.where("size > 0").select("row", "source_no", "order_key", "size"))
    pieces = stream.select(
        "row", "source_no", "first", (F.col("first") + F.col("size")).alias("end"),
        F.explode(
            F.sequence(
                F.floor(F.col("first") / BLOCK_WORDS), F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS)
            )
        ).alias("block"),
    )
    start = F.greatest(F.col("first"), F.col("block") * BLOCK_WORDS)
    stop = F.least(F.col("end"), (F.col("block") + 1) * BLOCK_WORDS, F.col("stop"))
    schedule = staged(slot_schedule(targets), "mix-schedule")
    segments = (
        pieces.join(schedule, ["source_no", "block"])
        .where(stop > start)
        .select("slot", "row", (start - F.col("first")).alias("from_word"), (stop - F.col("first")).alias("to_word"))
    )
    return placed, segments


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per input row: id, size, source_size, target, and the words that the mix takes of it."""
    placed, segments = mix_sources(docs, id_col, text_col, source_col)
    taken = segments.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, key_col: str, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix starts to read them.

    For training sets of whole documents: a source's words then add up to its
    target but for the documents at the borders of its last block.  ``key_col``
    names the document of a row; rows with the same key count as copies.
    """
    placed, segments = mix_sources(docs, key_col, text_col, source_col)
    starts = segments.where("from_word = 0").groupBy("row").agg(F.count(F.lit(1)).alias("times"))
    times = placed.join(starts, "row").groupBy(F.col("id").alias("key")).agg(F.max("times").alias("times"))
    times = staged(times, "mix-times")
    again = F.explode(F.sequence(F.lit(1), times["times"].cast("int")))
    return docs.join(times, docs[key_col] == times["key"]).select(*[docs[c] for c in docs.columns], again.alias("_turn")).drop("_turn")
