"""Document quality from rules that vote, weighed by estimated accuracy.

Each rule looks at one surface statistic of a text and votes "good", votes
"bad" or abstains.  No rule has to be right: expectation-maximisation over the
vote patterns of the whole corpus estimates how often each rule is right about
good and about bad texts, and a text is kept when its posterior probability of
being good reaches a threshold.

Everything runs as DataFrame expressions.  Texts are read once and reduced to
a few counts inside their own row, so no group of texts ever has to meet in a
task; the estimation runs over distinct vote patterns, of which there are at
most ``3 ** len(RULES)`` however large the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import SPACES, let, shingle_hashes, staged, words

#: Words in a window whose repetition counts, and the share of repeated words that fails a text.
REPEAT_WINDOW = 5
MAX_REPEATED_PCT = 20
MIN_WORDS = 10

#: Rule name -> (statistic, bad from, good up to): at or above the first bound
#: the rule votes bad, at or below the second good, and between them it abstains.
RULES = {
    "symbols": (lambda s: F.try_divide(s.n_symbols, s.n_words), 0.15, 0.03),
    "punctuation": (lambda s: F.try_divide(s.n_marks, s.word_chars), 0.12, 0.06),
    "capitals": (lambda s: F.try_divide(s.n_upper, s.word_chars), 0.5, 0.15),
    "shouting": (lambda s: F.try_divide(s.n_shouts, s.n_words), 0.2, 0.02),
    "repeats": (lambda s: F.try_divide(s.n_repeat_words, s.n_words), 0.1, 0.02),
    "duplicate_lines": (lambda s: F.try_divide(s.n_dup_lines, s.n_lines), 0.3, 0.05),
}


def repeated_words(word_array: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a ``window``-word run found twice or more in the same text.

    Sorting (hash, position) pairs inside the row brings equal runs together,
    so the work stays near-linear for texts of any length.
    """

    def covered(runs: Column) -> Column:
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            pairs,
            lambda p: F.filter(
                p,
                lambda x, i: (x["h"] == F.get(p, i + 1)["h"])
                | ((i > 0) & (x["h"] == F.get(p, F.greatest(i - 1, F.lit(0)))["h"])),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Each repeated run adds its words up to the start of the next one.
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, i: F.least(F.coalesce(F.get(s, i + 1) - p, F.lit(window)), F.lit(window))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    runs = shingle_hashes(F.transform(word_array, lambda w: F.xxhash64(w)), window)
    return let(
        runs,
        lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts per document; a null text counts as an empty one."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def kept_chars(value: Column, others: str) -> Column:
        return F.length(F.regexp_replace(value, others, "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        F.col(id_col),
        let(
            words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("w"),
        let(
            lines,
            lambda ls: F.struct(
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("l"),
        # What is left of a text without letters, digits and spaces is short,
        # so counting kinds of marks in it costs little.
        let(
            F.regexp_replace(text, r"[\p{L}\p{N}\s]++", ""),
            lambda m: F.struct(
                F.length(m).cast("long").alias("n_marks"),
                kept_chars(m, r"[^#*$%&|<>]++").alias("n_symbols"),
                kept_chars(m, r"[^!]++").alias("n_shouts"),
            ),
        ).alias("m"),
        kept_chars(text, r"\P{Lu}++").alias("n_upper"),
    ).select(id_col, "w.*", "l.*", "m.*", "n_upper")


def rule_votes(stats: DataFrame) -> DataFrame:
    """Add one column ``vote_<rule>`` per rule: 1 good, -1 bad, 0 abstains (also for no words)."""
    votes = {}
    for name, (statistic, bad_from, good_to) in RULES.items():
        value = statistic(stats)
        votes[f"vote_{name}"] = F.when(value >= bad_from, -1).when(value <= good_to, 1).otherwise(0)
    return stats.withColumns(votes)


def log_odds(accuracy: dict[str, tuple[float, float]], prior: float) -> Column:
    """Log-odds that a text is good, given its votes.

    ``accuracy[rule]`` holds how often a vote of the rule is right about good
    texts and about bad texts.
    """
    total = F.lit(math.log(prior / (1 - prior)))
    for name, (on_good, on_bad) in accuracy.items():
        vote = F.col(f"vote_{name}")
        total = total + F.when(vote == 1, math.log(on_good / (1 - on_bad))).when(
            vote == -1, math.log((1 - on_good) / on_bad)
        ).otherwise(0.0)
    return total


def estimate_accuracies(
    voted: DataFrame, rounds: int = 12, tolerance: float = 1e-4, strength: float = 0.02
) -> tuple[dict[str, tuple[float, float]], float]:
    """Rule accuracies and the share of good texts, by expectation-maximisation.

    Starts from rules that are mostly right.  ``strength`` is the weight of
    that belief, as a share of the corpus; it keeps a rule that hardly votes
    from drifting to 0 or 1.  Only sums over the vote patterns reach the
    calling process: two numbers a rule and one for the prior, each round.
    """
    names = list(RULES)
    patterns = voted.groupBy(*[f"vote_{n}" for n in names]).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # A text with any serious fault is bad, so good votes are weak evidence at first.
    accuracy, prior = {n: (0.95, 0.4) for n in names}, 0.8
    start = dict(accuracy)
    for _ in range(rounds):
        good = F.col("n") / (1 + F.exp(-log_odds(accuracy, prior)))
        scored = patterns.select("*", good.alias("good"), (F.col("n") - good).alias("bad"))
        sums = [F.sum("good").alias("good"), F.sum("bad").alias("bad")]
        for n in names:
            v = F.col(f"vote_{n}")
            sums += [
                F.sum(F.when(v == 1, F.col("good"))).alias(f"{n}_right_good"),
                F.sum(F.when(v != 0, F.col("good"))).alias(f"{n}_good"),
                F.sum(F.when(v == -1, F.col("bad"))).alias(f"{n}_right_bad"),
                F.sum(F.when(v != 0, F.col("bad"))).alias(f"{n}_bad"),
            ]
        s = {k: v or 0.0 for k, v in scored.agg(*sums).first().asDict().items()}
        total = s["good"] + s["bad"]
        if not total:
            break
        weight = strength * total + 1

        def settled(right: float, votes: float, belief: float) -> float:
            return min(0.995, max(0.005, (right + belief * weight) / (votes + weight)))

        before = accuracy
        accuracy = {
            n: (
                settled(s[f"{n}_right_good"], s[f"{n}_good"], start[n][0]),
                settled(s[f"{n}_right_bad"], s[f"{n}_bad"], start[n][1]),
            )
            for n in names
        }
        prior = min(0.99, max(0.01, s["good"] / total))
        if max(abs(a - b) for n in names for a, b in zip(accuracy[n], before[n], strict=True)) < tolerance:
            break
    return accuracy, prior


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_probability: float = 0.5
) -> DataFrame:
    """Counts, posterior quality and the keep decision for every document.

    Returns one row per input row: the id, the counts of ``text_statistics``,
    ``base_failed`` (under ``MIN_WORDS`` words, or too many repeated words),
    ``quality`` (posterior probability of being good) and ``kept``.  Null and
    empty texts have no words, so they fail.  Repeated rows and ids are judged
    each on their own; an empty table gives an empty result.  Other columns of
    ``docs`` are not read, whatever their names.
    """
    stats = staged(text_statistics(docs.select(id_col, text_col), id_col, text_col), "quality")
    voted = rule_votes(stats)
    accuracy, prior = estimate_accuracies(voted)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")
    )
    quality = 1 / (1 + F.exp(-log_odds(accuracy, prior)))
    return voted.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        *[f"vote_{n}" for n in RULES],
    )
