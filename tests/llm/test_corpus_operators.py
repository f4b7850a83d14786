"""Corpus operators against brute force, on small texts that are made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equilens.llm import (
    dart_minhash,
    disclosure,
    edit_join,
    language_id,
    repeated_spans,
    source_mix,
    token_blocks,
    toxicity,
    weak_supervision,
    winnowing,
)
from equilens.session import shared_path

SCHEMA = "doc_id bigint, text string, lang string, source string, count string, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeilnorstué", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain, repeated, near-copied, very long, null and empty texts."""
    rng = random.Random(7)
    passage, base = prose(rng, 90), prose(rng, 200).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (3, 77, 150)]
    plain = [prose(rng, rng.randint(12, 120)) for _ in range(25)]
    shared = [f"{prose(rng, 9)} {passage} {prose(rng, 9)}" for _ in range(6)]
    odd = [None, "", " \n\t", "one", "spam " * 300, "a" * 900, prose(rng, 6000), "same line\nsame line\n\nx", "A,B;c 1.2"]
    return [*plain, *near, *shared, *odd, plain[0], plain[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, "c", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)  # the last row repeats another


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics(docs, texts):
    found = {r.doc_id: r for r in weak_supervision.judge_quality(docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = WORDS.findall(text)
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        counts = collections.Counter(runs)
        repeated = {j + k for j, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[30].split()[12:40]).upper().replace("É", "é")), (2, "one"), (10, None), (3, texts[2])]
    found = {r.doc_id: r for r in winnowing.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}

    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    hits = 0
    for i, text in enumerate(texts):
        words, covered, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if tuple(words[j : j + n]) in windows:
                    covered.update(range(j, j + n))
                    names |= windows[tuple(words[j : j + n])]
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(words), len(covered), len(names), digest, bool(covered))
        hits += bool(covered)
    assert hits >= 6


def test_near_duplicate_classes(docs, texts):
    rows = dart_minhash.near_duplicate_classes(docs).collect()
    classes = collections.defaultdict(set)
    for row in rows:
        classes[row.class_id].add(row.doc_id)
    assert {25, 26, 27} in classes.values()
    assert {0, len(texts) - 2, len(texts) - 1} in classes.values()
    assert sum(r.keeper for r in rows) == len(classes) and len(rows) == len(texts) + 1


def test_repeated_spans_and_crowded_groups(docs, texts, monkeypatch):
    # The text "a a a..." of one row and the copied row repeat long strings as well.
    copies = [*texts, texts[1]]
    data = [(t or "").encode() for t in copies]
    counts = collections.Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    for group in (20_000, 2):
        monkeypatch.setattr(repeated_spans, "GROUP", group)
        found = {r.doc_id: r for r in repeated_spans.remove_repeats(docs).drop("kept_text").collect()}
        for i, b in enumerate(data[:-1]):
            gone = bytearray(len(b))
            for s in range(len(b) - 399):
                if counts[b[s : s + 400]] > 1:
                    gone[s : s + 400] = b"\1" * 400
            kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
            runs = sum(1 for r in bytes(gone).split(b"\0") if r)
            assert tuple(found[i])[1:] == (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())


def test_token_blocks_round_trip(spark, docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = token_blocks.write_token_blocks(docs, shared_path(spark, "tokens"), file)
    rows = sorted(token_blocks.read_token_index(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, text in zip(rows, [texts[0], texts[1], *texts[1:]], strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(token_blocks.read_document_ids(spark, path, 1)) == 2


def test_documents_are_encoded_in_small_batches(spark, monkeypatch):
    limit, name, real = token_blocks.BATCH_DOCS, "spark.sql.execution.arrow.maxRecordsPerBatch", token_blocks.mapped

    def watched(df, function, schema):
        def checked(batches):
            for batch in batches:
                assert batch.num_rows <= limit
                yield batch

        return real(df, lambda batches: function(checked(batches)), schema)

    monkeypatch.setattr(token_blocks, "mapped", watched)
    before = spark.conf.get(name)
    docs = spark.range(16 * limit).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = token_blocks.write_token_blocks(docs, shared_path(spark, "tokens"), file)
    assert token_blocks.read_token_index(spark, path).count() == 16 * limit
    assert spark.conf.get(name) == before


def test_mix_meets_targets(docs):
    rows = source_mix.taken_words(docs).collect()
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source_size: r.target for r in rows}.values()) - total) < 1e-6 * total
    taken = collections.Counter()
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
    assert all(abs(target - n) <= 1 for (_, target), n in taken.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.taken_words(docs).collect()))


def test_mixed_documents_keep_all_their_columns(docs):
    # Names that the operator uses for columns of its own.
    clashing = docs.withColumns({"times": F.lit("t"), "key": F.lit("k"), "size": F.col("doc_id")})
    mixed = source_mix.mixed_documents(clashing, "doc_id")
    assert mixed.columns == clashing.columns
    found = mixed.collect()
    assert found and {(r.times, r.key, r["size"] - r.doc_id) for r in found} == {("t", "k", 0)}


def test_terms_that_disclose(spark):
    rows = [f"{w} Zanzibar z.r@mail.example {w}" for w in ("call", "yesterday", "new")] + ["nothing of Zanzibar here"]
    rows += [f"filler {i} q{i}@mail.example" for i in range(60)] + ["+49 30 1234567 4111 1111 1111 1111 10.0.0.256 1.2.3.4"]
    found = disclosure.span_digest(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert spans[0] == "email:14:30,term:5:13"
    assert spans[3] == "term:11:19"
    assert spans[len(rows) - 1] == "ip:46:53"


def test_short_names_disclose(spark):
    # Made-up people and addresses.
    rows = [f"{w} Wu z.r@mail.example {w}" for w in ("call", "yesterday", "new")] + ["nothing of Wu here"]
    rows += [f"{w} 李明 q.p@mail.example {w}" for w in ("ask", "tomorrow", "old")]
    rows += [f"filler {i} q{i}@mail.example" for i in range(60)]
    found = disclosure.span_digest(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert spans[3] == "term:11:13" and spans[4] == "email:7:23,term:4:6"


def test_terms_disclose_frequent_entities(spark):
    # Made-up people and addresses.
    def terms(rows):
        frame = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
        found = disclosure.personal_spans(frame).collect()
        return {s.value for r in found for s in r.terms}

    alone = [f"{w} Zanzibar z.r@mail.example" for w in ("call", "yesterday", "new")]
    assert terms(alone) == {"Zanzibar"}
    # Two thirds of all mentions are of one address; "write" stands next to any.
    often = [f"write {w} Zanzibar z.r@mail.example" for w in ("one", "two", "three", "four")]
    assert terms([*often, "write five q.p@mail.example", "write six o.n@mail.example"]) == {"Zanzibar"}


def test_misspelled_terms_are_found():
    trie = toxicity.LevenshteinTrie({"stupid": 4.0, "scum": 3.0})
    assert trie["stupid!"] == (4.0, True) and trie["stuupid"] == (4.0, False) and trie["stupd"] == (4.0, False)
    assert trie["5tupid"] == (4.0, False) and trie["scam"] is None and trie["study"] is None and trie["..."] is None


def test_edit_distance_and_line_links(spark):
    rng = random.Random(5)
    lines = set()
    for _ in range(25):
        line = "".join(rng.choices("abcdé ", k=rng.randint(12, 30)))
        i = rng.randrange(len(line))
        lines |= {line, line[:i] + line[i + 1 :], line[:i] + "x" + line[i:], line[:i] + "yy" + line[i + 1 :]}
    lines = sorted(lines)

    def distance(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            now = [i]
            for j, y in enumerate(b, 1):
                now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
            last = now
        return last[-1]

    frame = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    for edits in (1, 2):
        expected = {
            (i, j) for i, a in enumerate(lines) for j, b in enumerate(lines)
            if i < j and min(len(a), len(b)) >= 12 and distance(a, b) <= edits
        }
        assert {(r.a, r.b) for r in edit_join.similar_lines(frame, edits).collect()} == expected


def test_long_lines_with_changed_words_are_linked(spark):
    rng = random.Random(8)
    rows = []
    for n in (4, 8, 15, 40, 90):
        line = [*prose(rng, n).split(), "between", *prose(rng, n).split()]
        changed = [x if x != "between" else "betwixt" for x in line]
        rows += [" ".join(line), " ".join(changed), prose(rng, 2 * n)]
    frame = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")
    assert {(r.a, r.b) for r in edit_join.similar_lines(frame).collect()} == {(i, i + 1) for i in range(0, len(rows), 3)}


def test_line_links_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["ab", "cde", "fghi", "é", "jk"]
    rows = ["x" * 100, "x" * 97 + "yyy", "x" * 96 + "yyyy", "tiny", "tinz", "a b  c d e f g h", "a b c d e f g h", "a b c d e f g i"]
    for n in (3, 7, 8, 9, 19, 20, 38, 39, 40, 41, 59, 60, 62, 130):
        for _ in range(3):
            line = [rng.choice(words) + str(rng.randint(0, 40)) for _ in range(n)]
            rows.append(" ".join(line))
            for edits in (1, 2, 3, 3, 4):  # anywhere, so often spread evenly
                changed = list(line)
                for _ in range(edits):
                    i = rng.randrange(len(changed))
                    changed[i : i + rng.randint(0, 1)] = rng.choice([[], ["new"], ["ab1"]])
                    changed = changed or ["none"]
                rows.append(" ".join(changed))
            i = rng.randrange(len(rows[-1]))
            rows.append(rows[-1][:i] + rng.choice(["", "q", " "]) + rows[-1][i + 1 :])
    rows = sorted(set(rows))
    frame = spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")
    expected = {(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and edit_join.nearly_equal(a, b)}
    assert len(expected) > 100
    pairs = [(a, b) for a in rows for b in rows]
    assert edit_join.nearly_equal_pairs(*map(list, zip(*pairs, strict=True))).tolist() == [edit_join.nearly_equal(a, b) for a, b in pairs]
    assert {(r.a, r.b) for r in edit_join.similar_lines(frame).collect()} == expected


def test_one_line_of_a_class_is_kept(spark):
    line = "one two three four five six seven eight nine"
    rows = [(1, f"{line}\n\n{line}"), (1, f"{line}\n\n{line}"), (None, None), (2, line.replace("five", "5")), (3, "another line altogether")]
    found = edit_join.line_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.n_links) for r in found) == [(1, 0, 1), (1, 0, 1), (1, 2, 1), (1, 2, 1), (2, 0, 1), (3, 0, 0)]
    assert sorted((r.doc_id, r.line_no) for r in found if r.kept) == [(1, 0), (3, 0)]


def test_evidence_settles_the_language(spark):
    rng = random.Random(3)
    word = {"de": "schen ung der", "en": "the ing and"}
    rows = [(i, " ".join(rng.choices(word[x].split(), k=40)), x, f"www.host{i % 3}.{x}") for i, x in enumerate(["de", "en"] * 20)]
    rows += [(100, None, "en", None), (101, "12 34", "en", "x"), (102, "THE ING AND THE", None, "https://a.b.en/x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    found = {r.doc_id: r for r in language_id.identify_languages(frame, language_id.fit_trigram_models(frame, "doc_id", "text", "lang")).collect()}
    assert all(found[r[0]].language == r[2] and found[r[0]].kept for r in rows[:40])
    assert found[102].language == "en" and not found[100].kept and not found[101].kept


def test_rare_languages_have_models(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCS", 20)
    rng = random.Random(4)
    word = {"en": "the ing and", "ru": "что это как"}
    rows = [(i, " ".join(rng.choices(word[x].split(), k=40)), x, None) for i, x in enumerate(["en"] * 1500 + ["ru"] * 2)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    models = language_id.fit_trigram_models(frame, "doc_id", "text", "lang")
    assert models.languages == ("en", "ru")
    found = {r.doc_id: r for r in language_id.identify_languages(frame, models).collect()}
    assert all(found[r[0]].language == r[2] and found[r[0]].kept for r in rows)


def test_empty_tables(spark, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    results = [
        weak_supervision.judge_quality(empty), winnowing.contamination(empty, items), winnowing.contamination(empty, items.limit(0)),
        dart_minhash.near_duplicate_classes(empty), repeated_spans.remove_repeats(empty), source_mix.taken_words(empty),
        disclosure.span_digest(empty), edit_join.line_classes(empty),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
        language_id.identify_languages(empty, language_id.fit_trigram_models(empty, "doc_id", "text", "lang")),
        token_blocks.read_token_index(spark, token_blocks.write_token_blocks(empty, shared_path(spark, "tokens"), file)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_documents_that_share_many_buckets_are_compared_once(spark, monkeypatch):
    chance = random.Random(5)
    bags = []
    for node in range(60):
        bag = list(range(1000 * (node % 12), 1000 * (node % 12) + 10))
        if node % 3:
            bag[chance.randrange(10)] = 100_000 + node  # near the unchanged ones, not each other
        bags.append((node, np.array(sorted(bag), "<u4").tobytes(), [0] * (dart_minhash.SKETCH_BITS // 64)))
    buckets = {b: chance.sample(range(60), 12) for b in range(40)}
    members = [(b, 12, n) for b, nodes in buckets.items() for n in nodes]
    compared, real = [], dart_minhash.mapped

    def watched(df, function, schema):
        compared.extend((r.a, r.b) for r in df.select("a", "b").collect())
        return real(df, function, schema)

    monkeypatch.setattr(dart_minhash, "mapped", watched)
    found = dart_minhash.link_classes(
        spark.createDataFrame(members, "bucket bigint, size bigint, node bigint"),
        spark.createDataFrame(bags, "node bigint, bag binary, sketch array<bigint>"),
    )
    classes = {r["node"]: r["class"] for r in found.collect()}
    assert len(compared) == len(set(compared)) > 100

    expected = {n: n for nodes in buckets.values() for n in nodes}
    sets = {n: set(np.frombuffer(bag, "<u4").tolist()) for n, bag, _ in bags}
    links = [
        (a, b) for nodes in buckets.values() for a in nodes for b in nodes
        if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    for _ in expected:
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert classes == expected and len(set(expected.values())) < len(expected)
