"""Language identification from several kinds of evidence.

Text alone misleads for short or mixed documents, and so does a language
declared in the markup or implied by an address.  Here they are fused by Bayes'
rule: the likelihood of the text under a byte-trigram model of each language,
the reliability of declarations, and a prior for the host.  The prior is the
share of languages among the host's documents, smoothed towards that of its
domain, that towards the address suffix (``.de``), and that towards the whole
corpus, so a host with few documents borrows from its surroundings.

Shares come from grouped sums over all documents; counts of a host are tiny
next to its documents, so a host with most of the corpus costs no task more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged
from equilens.llm.text_arrays import utf8

UNKNOWN = "und"
#: Labelled documents of each language, about, and characters of each document
#: that the trigram models are fitted on.  Rarer languages give all they have.
SAMPLE_DOCS = 4000
SAMPLE_CHARS = 2000
#: Log-probability of a trigram in no known language; a language has to do better.
UNKNOWN_TRIGRAM = -10.5
#: Neighbouring trigrams overlap, so a long text counts as this many independent ones.
INDEPENDENT = 60.0
#: How often a declared language is right.
DECLARED_RIGHT = 0.9
#: Documents that each wider level counts for when it smooths the level below.
SMOOTHING = 20.0

_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)


def trigrams(data: np.ndarray) -> np.ndarray:
    """16-bit hashes of the byte trigrams of a text, without case, digits and punctuation."""
    folded = _FOLD[data]
    # Capital Latin letters with accents are 0x20 below the small ones, after the byte C3.
    accented = (folded[:-1] == 0xC3) & (folded[1:] >= 0x80) & (folded[1:] <= 0x9E)
    folded[1:][accented] += 0x20
    if len(folded) < 3:
        return np.zeros(0, dtype=np.uint16)
    a, b, c = (folded[i : len(folded) - 2 + i].astype(np.uint32) for i in range(3))
    letters = (a != 0x20) | (b != 0x20)
    return (((a * 31 + b) * 2053 + c * 7) & 0xFFFF)[letters].astype(np.uint16)


@dataclass(frozen=True)
class TrigramModels:
    """Log-probabilities of trigrams, one column per language."""

    languages: tuple[str, ...]
    table: np.ndarray

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with the log-likelihoods of the languages and ``UNKNOWN``."""
        for batch in batches:
            scores = [self.score(utf8(text)).tolist() for text in batch.column("text")]
            at = batch.schema.get_field_index("text")
            yield batch.remove_column(at).append_column("text_score", pa.array(scores, pa.list_(pa.float64())))

    def score(self, data: np.ndarray) -> np.ndarray:
        total, n = np.zeros(len(self.languages) + 1), 0
        for start in range(0, len(data), 1 << 20):  # bounds the memory for very long texts
            grams = trigrams(data[start : start + (1 << 20)])
            total[:-1] += self.table[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        total[-1] = UNKNOWN_TRIGRAM * n
        return total * (min(n, INDEPENDENT) / n) if n else total


@dataclass(frozen=True)
class TrigramCounts:
    """Emits (label, gram, n) rows: how often each trigram occurs in the texts of a label."""

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
                total = counts.setdefault(label, np.zeros(1 << 16, dtype=np.int64))
                total += np.bincount(trigrams(utf8(text)), minlength=1 << 16)
        for label, total in counts.items():
            grams = np.flatnonzero(total)
            # A text without letters still makes its label known.
            grams = grams if len(grams) else np.zeros(1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(total[grams])],
                names=["label", "gram", "n"],
            )


def fit_trigram_models(docs: DataFrame, id_col: str, text_col: str, label_col: str) -> TrigramModels:
    """Models of all labels, each of about ``SAMPLE_DOCS`` of its documents, picked by a hash of id and text.

    Every label has its own share, so a language keeps its model however rare
    it is in the corpus.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("order")
    ).where(F.col("label").isNotNull() & (F.length("text") > 0))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    place = F.col("order") / float(1 << 64) + 0.5  # evenly spread from 0 to 1
    found = (
        labelled.join(F.broadcast(sizes), "label")
        .where(place * F.col("size") <= SAMPLE_DOCS)
        .select("label", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
        .transform(mapped, TrigramCounts(), "label string, gram int, n bigint")
        .groupBy("label", "gram").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts: dict[str, np.ndarray] = {}
    labels = found.column("label").combine_chunks().dictionary_encode()
    codes, grams, n = labels.indices.to_numpy(), found.column("gram").to_numpy(), found.column("n").to_numpy()
    for code, label in enumerate(labels.dictionary.to_pylist()):
        own = codes == code
        counts[label] = np.bincount(grams[own], weights=n[own], minlength=1 << 16)
    languages = tuple(sorted(counts))
    columns = [np.log((counts[x] + 0.1) / (counts[x].sum() + 0.1 * (1 << 16))) for x in languages]
    table = np.stack(columns, axis=1) if columns else np.zeros((1 << 16, 0))
    return TrigramModels(languages, table.astype(np.float32))


def address_levels(address: Column) -> dict[str, Column]:
    """Suffix, domain and host of a URL or host name; empty where there is none."""
    host = F.lower(F.regexp_extract(F.coalesce(address, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/@?#]*@)?([^/:?#]*)", 1))
    suffix = F.when(host.contains("."), F.substring_index(host, ".", -1)).otherwise("")
    return {"suffix": suffix, "domain": F.substring_index(host, ".", -2), "host": host}


def _with_priors(scored: DataFrame, n_languages: int) -> DataFrame:
    """Add ``prior``: language shares of the host, smoothed level by level."""
    best = F.array_position("text_score", F.array_max("text_score"))
    votes = [F.sum(F.when(best == i + 1, 1.0).otherwise(0.0)).alias(f"v{i}") for i in range(n_languages)]
    counts = staged(scored.groupBy("suffix", "domain", "host").agg(*votes), "host-languages")

    def smoothed(level: DataFrame, wider: Column) -> Column:
        total = sum((F.col(f"v{i}") for i in range(n_languages)), F.lit(0.0))
        return F.array(
            *[(F.col(f"v{i}") + SMOOTHING * wider[i]) / (total + SMOOTHING) for i in range(n_languages)]
        )

    sums = [F.sum(f"v{i}").alias(f"v{i}") for i in range(n_languages)]
    flat = F.array(*[F.lit(1.0 / n_languages)] * n_languages)
    corpus = counts.agg(*[F.coalesce(F.sum(f"v{i}"), F.lit(0.0)).alias(f"v{i}") for i in range(n_languages)]).first()
    total = sum(corpus) + SMOOTHING
    shares = F.array(*[F.lit((v + SMOOTHING / n_languages) / total) for v in corpus]) if sum(corpus) else flat
    by_suffix = counts.groupBy("suffix").agg(*sums)
    by_suffix = by_suffix.select("suffix", smoothed(by_suffix, shares).alias("wider"))
    by_domain = counts.groupBy("suffix", "domain").agg(*sums).join(by_suffix, "suffix")
    by_domain = by_domain.select("domain", smoothed(by_domain, F.col("wider")).alias("wider"))
    by_host = counts.join(by_domain, "domain")
    by_host = by_host.select("host", smoothed(by_host, F.col("wider")).alias("prior"))
    return scored.join(by_host, "host")


def identify_languages(
    docs: DataFrame,
    models: TrigramModels,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str = "lang",
    address_col: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """The language of every document, with its probability.

    Returns one row per input row: the id, ``language``, ``probability`` and
    ``kept``.  A document is kept when a known language reaches
    ``min_probability``.  Texts that are null, empty or without letters are
    ``UNKNOWN`` and not kept, whatever else is declared.  A null or unknown
    declaration says nothing; documents without an address share one host.
    Without any fitted language all documents are ``UNKNOWN``.
    """
    named = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lower(F.col(declared_col)).alias("declared"),
        *[level.alias(name) for name, level in address_levels(F.col(address_col)).items()],
    )
    languages = models.languages
    if not languages:
        return named.select(
            F.col("id").alias(id_col), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("kept")
        )
    id_type = named.schema["id"].dataType.simpleString()
    scored = staged(
        named.transform(
            mapped,
            models, f"id {id_type}, declared string, suffix string, domain string, host string, text_score array<double>"
        ),
        "text-scores",
    )
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    known = F.col("declared").isin([x.lower() for x in languages])
    logs = [
        F.col("text_score")[i]
        + F.log(F.col("prior")[i])
        + F.when(known, F.when(F.col("declared") == x.lower(), F.log(F.lit(DECLARED_RIGHT))).otherwise(float(np.log(wrong or 1))))
        .otherwise(0.0)
        for i, x in enumerate(languages)
    ]
    # No language: an even prior and nothing to say about declarations.
    logs.append(F.col("text_score")[len(languages)] + float(np.log(1 / (len(languages) + 1) ** 2)))
    fused = _with_priors(scored, len(languages)).select("id", F.array(*logs).alias("logs"), F.array_max("text_score").alias("most"))
    top = F.array_max("logs")
    total = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    named_languages = F.array(*[F.lit(x) for x in (*languages, UNKNOWN)])
    read = F.col("most") < 0  # a text without letters scores 0 everywhere
    return fused.select(
        "id",
        F.when(read, F.element_at(named_languages, F.array_position("logs", top).cast("int"))).otherwise(UNKNOWN).alias("language"),
        F.when(read, 1 / total).otherwise(0.0).alias("probability"),
    ).select(
        F.col("id").alias(id_col), "language", "probability",
        ((F.col("language") != UNKNOWN) & (F.col("probability") >= min_probability)).alias("kept"),
    )


def page_evidence(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``declared`` of raw HTML: its words, and the language its root element declares."""
    html = F.col(html_col)
    text = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*+>.*?</\1\s*+>|<[^>]*+>", " ")
    declared = F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1)
    return pages.withColumns({"text": text, "declared": F.nullif(declared, F.lit(""))})
