"""Toxic documents, by a lexicon that also catches misspelled terms.

The lexicon is learnt from labelled documents: words that mark toxic ones.
Every word of a text is run against all terms at once, by walking a trie of the
lexicon with a Levenshtein automaton of the word, so ``idi0t`` or ``stuupid``
are found too.  The words around a match then tell quotation from abuse, and a
logistic model weighs exact, misspelled and quoted matches.

Each document is scored in its own row; only the lexicon and six weights are
sent to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import mapped, staged, words

#: Labelled documents of each class that the lexicon and the weights are fitted on.
SAMPLE_DOCS = 10_000
#: Terms of the lexicon, at most; they occur in so many toxic sample documents and
#: are so many times (as a logarithm) likelier there.
MAX_TERMS = 1000
MIN_SUPPORT = 5
MIN_LOG_ODDS = 3.0
#: From this length on, one letter of a term may be wrong, missing, added.
FUZZY_LENGTH = 5
#: Words before and after a match in which quotation marks count.
CONTEXT_WORDS = 4
QUOTES = "\"“”„«»"
MARKS = ".,;:!?()[]{}#$%&*|<>'-_" + QUOTES


class LevenshteinTrie(dict):
    """Terms within one edit of a word; remembers words, as a dictionary of matches.

    A match is (weight, exact), or None.  The automaton's state is two bit
    sets: how much of the word can have been read without an error, and with
    one.
    """

    END = ""

    def __init__(self, weights: dict[str, float], remember: int = 500_000):
        super().__init__()
        self.weights, self.remember = weights, remember
        # One edit leaves one half of a term as it is, at the word's start or end.
        # So a word is walked from an intact first half on, or backwards from an intact last half.
        fuzzy = [t for t in weights if len(t) >= FUZZY_LENGTH]
        self.sides = []
        for way in (1, -1):
            halves: dict[int, set[str]] = {}  # by the length of the words that they are looked up for
            for term in fuzzy:
                half = term[: len(term) // 2] if way == 1 else term[len(term) // 2 :][::-1]
                for length in range(len(term) - 1, len(term) + 2):
                    halves.setdefault(length, set()).add(half)
            sizes = {length: sorted({len(h) for h in found}) for length, found in halves.items()}
            self.sides.append((self.trie({t[::way]: t for t in fuzzy}), halves, sizes, way))
        self.longest = max(map(len, weights), default=0) + 1

    @classmethod
    def trie(cls, terms: dict[str, str]) -> dict:
        root: dict = {}
        for letters, term in terms.items():
            node = root
            for letter in letters:
                node = node.setdefault(letter, {})
            node[cls.END] = term
        return root

    def closest(self, word: str) -> tuple[float, bool] | None:
        if word in self.weights:
            return self.weights[word], True
        if not FUZZY_LENGTH - 1 <= len(word) <= self.longest:
            return None
        found = 0.0
        for root, halves, sizes, way in self.sides:
            letters = word[::way]
            # The shortest intact half has the terms of all longer ones below it.
            same_length = halves.get(len(word), ())
            intact = next((n for n in sizes.get(len(word), ()) if letters[:n] in same_length), 0)
            if intact:
                found = max(found, self.best_below(root, letters, intact))
        return (found, False) if found else None

    def best_below(self, root: dict, word: str, intact: int) -> float:
        """The greatest weight of the terms that start as ``word`` does and are within one edit of it."""
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        done, found = 1 << len(word), 0.0
        waiting = [(root, 1, 3, 0)]
        while waiting:
            node, clean, wrong, depth = waiting.pop()
            for letter, child in [(word[depth], node[word[depth]])] if depth < intact else node.items():
                if letter == self.END:
                    if wrong & done:
                        found = max(found, self.weights[child])
                    continue
                at = places.get(letter, 0)
                next_clean = (clean & at) << 1
                next_wrong = (wrong & at) << 1 | clean | clean << 1 | next_clean << 1
                if next_wrong:
                    waiting.append((child, next_clean, next_wrong, depth + 1))
        return found

    def __missing__(self, chunk: str) -> tuple[float, bool] | None:
        if len(self) > self.remember:
            self.clear()
        found = self[chunk] = self.closest(chunk.strip(MARKS))
        return found


def text_features(lexicon: LevenshteinTrie, text: str) -> list[float]:
    """What the logistic model sees of a text: matches by kind, their weight and density."""
    chunks = text.lower().split()
    hits = [(i, m) for i, m in enumerate(map(lexicon.__getitem__, chunks)) if m]
    exact = misspelled = quoted = total = 0.0
    for i, (weight, is_exact) in hits:
        before, after = chunks[max(0, i - CONTEXT_WORDS) : i + 1], chunks[i : i + CONTEXT_WORDS + 1]
        if any(c[0] in QUOTES for c in before) and any(c.rstrip(".,;:!?")[-1:] in QUOTES for c in after if c):
            quoted += 1
        elif is_exact:
            exact += 1
            total += weight
        else:
            misspelled += 1
    return [
        math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), math.log1p(total),
        math.log1p(1000 * (exact + misspelled) / (len(chunks) + 50)),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the weights of its terms, and those of the features (the first is constant)."""

    terms: dict[str, float]
    weights: tuple[float, ...] = ()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``features`` or, if there are weights, a ``score``."""
        lexicon = LevenshteinTrie(self.terms)
        weights = np.asarray(self.weights)
        for batch in batches:
            rows = [text_features(lexicon, t.as_py() or "") for t in batch.column("text")]
            at = batch.schema.get_field_index("text")
            rest = batch.remove_column(at)
            if not len(weights):
                yield rest.append_column("features", pa.array(rows, pa.list_(pa.float64())))
                continue
            logits = np.asarray(rows).reshape(-1, len(weights) - 1) @ weights[1:] + weights[0]
            yield rest.append_column("score", pa.array(1 / (1 + np.exp(-logits))))


def fit_logistic(features: np.ndarray, labels: np.ndarray, share: float, penalty: float = 1.0) -> tuple[float, ...]:
    """Weights by Newton's method; ``share`` is the true share of label 1, whatever that of the sample is."""
    x = np.hstack([np.ones((len(features), 1)), features])
    weights = np.zeros(x.shape[1])
    drawn = labels.mean()
    importance = np.where(labels == 1, share / drawn, (1 - share) / (1 - drawn))
    ridge = penalty * np.diag([1e-6, *np.ones(x.shape[1] - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (labels - p)) - ridge @ weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and the weights from labelled documents (ids in ``labels``).

    At most ``SAMPLE_DOCS`` of each class are used, picked by a hash of their
    id.  Without documents of both classes the model finds nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel({}, (-5.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS) for c in (0, 1)]
    sample = staged(  # the picked ids are bounded by SAMPLE_DOCS
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked[0].unionByName(picked[1])), "id"),
        "toxicity-sample",
    )
    drawn = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not drawn.get(0) or not drawn.get(1):
        return ToxicityModel({}, (-5.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    # Copies of a text say no more than one.
    seen = sample.dropDuplicates(["text", "label"]).select(
        "label", F.explode(F.array_distinct(F.transform(words(F.lower("text")), lambda w: F.btrim(w, F.lit(MARKS))))).alias("term")
    )
    in_toxic, in_clean = (F.sum((F.col("label") == c).cast("int")) for c in (1, 0))
    odds = F.log((F.col("toxic") / drawn[1]) / ((F.col("clean") + 0.5) / drawn[0]))
    terms = (
        seen.where(F.length("term") > 2).groupBy("term").agg(in_toxic.alias("toxic"), in_clean.alias("clean"))
        .where((F.col("toxic") >= MIN_SUPPORT) & (odds >= MIN_LOG_ODDS))
        .select("term", odds.alias("odds")).orderBy(F.desc("odds"), "term").limit(MAX_TERMS).collect()
    )
    lexicon = {r.term: r.odds for r in terms}
    rows = sample.select("label", "text").transform(mapped, ToxicityModel(lexicon), "label int, features array<double>").collect()
    features, truth = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    return ToxicityModel(lexicon, fit_logistic(features, truth, counts[1] / (counts[0] + counts[1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``score`` between 0 and 1; null and empty texts have no matches."""
    named = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return named.transform(mapped, model, f"{id_col} {named.schema[0].dataType.simpleString()}, score double")
