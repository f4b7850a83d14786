"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  Words around them can reveal
the same person: a name that nearly always stands next to one e-mail address
tells as much as the address.  How much a term discloses about an entity is
estimated from the whole corpus, as the share of the term's occurrences that
stand next to the entity; telling terms are marked wherever they occur.

All steps are DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.llm.common import let, staged

_LOCAL = "[A-Za-z0-9._%+-]"
#: Kind -> pattern of its candidates.  A match starts where a run of its
#: characters does, or where the last match ended; starting inside a run could
#: only fail again, and would take quadratic time in long runs.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Words on either side of an entity that count as its context.
CONTEXT_WORDS = 5
CONTEXT_CHARS = 80
#: A term discloses an entity if it stands next to it in so many different
#: contexts, and in at least this share of its occurrences.
MIN_CONTEXTS = 3
MIN_SHARE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern, with their places in characters and what surrounds them."""

    def placed(found: Column, between: Column) -> Column:
        return F.aggregate(
            found,
            F.struct(
                F.lit(0).alias("end"),
                F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>").alias("out"),
            ),
            lambda acc, value: let(
                acc["end"] + F.length(F.get(between, F.size(acc["out"]))),
                lambda start: F.struct(
                    (start + F.length(value)).alias("end"),
                    F.array_append(
                        acc["out"],
                        F.struct(
                            start.alias("start"),
                            (start + F.length(value)).alias("end"),
                            value.alias("value"),
                            F.right(F.get(between, F.size(acc["out"])), F.lit(CONTEXT_CHARS)).alias("before"),
                            F.left(F.get(between, F.size(acc["out"]) + 1), F.lit(CONTEXT_CHARS)).alias("after"),
                        ),
                    ).alias("out"),
                ),
            ),
            lambda acc: acc["out"],
        )

    found = let(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda between: placed(m, between))),
    )
    valid = F.filter(F.coalesce(found, F.array()), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: m.withField("kind", F.lit(kind)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _letters(text: Column) -> Column:
    """Runs of letters, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def disclosing_terms(mentions: DataFrame, docs: DataFrame) -> DataFrame:
    """(term, entity, share) for terms that give an entity away.

    ``mentions`` has one row per entity found (entity, before, after); ``docs``
    has the texts, over which all occurrences of the candidates are counted.
    A context that is copied counts once, so that copies of a page do not make
    its words telling.  A term that stands next to several entities has to make
    this one likelier than it is among all mentions, so that words that go with
    any address do not point to the most frequent one.
    """
    near = F.concat(
        F.slice(F.reverse(_letters("before")), 1, CONTEXT_WORDS), F.slice(_letters("after"), 1, CONTEXT_WORDS)
    )
    contexts = mentions.select("entity", F.xxhash64("before", "after").alias("context"), F.explode(F.array_distinct(near)).alias("term"))
    pairs = (
        contexts.groupBy("entity", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count(F.lit(1)).alias("together"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    pairs = staged(pairs, "entity-terms")
    if pairs.isEmpty():
        return pairs.select("term", "entity", F.lit(0.0).alias("share"))
    total = mentions.count()
    entities = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))
    beside = contexts.groupBy("term").agg(F.count(F.lit(1)).alias("beside"))
    occurrences = (
        docs.select(F.explode(_letters("text")).alias("term"))
        .join(pairs.select("term").distinct(), "term", "left_semi")
        .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    share = F.col("together") / F.col("occurrences")
    likelier = F.col("together") / F.col("beside") > F.col("mentions") / F.lit(total)
    return (
        pairs.join(occurrences, "term").join(beside, "term").join(entities, "entity")
        .where((share >= MIN_SHARE) & (likelier | (F.col("together") == F.col("beside"))))
        .select("term", "entity", share.alias("share"))
    )


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every document: its id, ``found`` by form, and ``terms`` that disclose it.

    Both are arrays of spans (start, end, value, before, after, kind) with
    places in characters, end exclusive.  Null texts count as empty.  Repeated
    rows each get the same result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = F.concat(*[matches(F.col("text"), F.lit(p), kind) for kind, p in PATTERNS.items()])
    found = staged(named.select("id", "text_hash", spans.alias("found")), "personal-data")
    mentions = found.select(F.explode("found").alias("s")).select(
        F.lower("s.value").alias("entity"), "s.before", "s.after"
    )
    terms = staged(disclosing_terms(mentions, named).select("term").distinct(), "disclosing-terms")
    if terms.isEmpty():
        return found.select("id", "found", F.slice("found", 1, 0).alias("terms"))
    holding = (
        named.select("id", "text_hash", F.explode(F.array_distinct(_letters("text"))).alias("term"))
        .join(terms, "term").groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("term")).alias("words"))
    )

    def same(a: str, b: str) -> Column:
        return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))

    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    marked = (
        named.alias("d").join(holding.alias("h"), same("d", "h")).select("d.id", "d.text_hash", "d.text", pattern.alias("pattern"))
        .select("id", "text_hash", matches(F.col("text"), F.col("pattern"), TERM).alias("terms"))
        .groupBy("id", "text_hash").agg(F.first("terms").alias("terms"))
    )
    joined = found.alias("f").join(marked.alias("m"), same("f", "m"), "left").select("f.id", "found", "terms")
    apart = F.filter(
        F.coalesce("terms", F.array()),
        lambda t: ~F.exists("found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    return joined.select("id", "found", apart.alias("terms"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one."""
    return F.aggregate(
        F.sort_array(spans),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(
            s["start"] >= acc["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))),
        lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)),
    )


def span_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: counts by kind, a hash of the spans found by form, and all spans as text."""
    found = personal_spans(docs, id_col, text_col)

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias(id_col), *map(count, PATTERNS), F.sha2(_written(F.col("found")), 256).alias("base_sha256"),
        _written(F.concat("found", "terms")).alias("spans"),
    )

