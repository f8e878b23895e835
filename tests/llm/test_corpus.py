"""The corpus operators against plain brute-force versions, on small rows that
the tests make up: repeated, empty, very long and missing texts included."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lotwise.llm import (
    decontaminate,
    exact_dedup,
    jobs,
    line_chunks,
    packing,
    page_blocks,
    page_text,
    privacy,
    quality,
    simhash,
    suffix_dedup,
    tokens,
)

SCHEMA = "doc_id long, text string, digest string, row_no string, label string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    r = random.Random(5)
    words = ["the", "Of", "and", "Straße", "été", "x1", *("w%d" % i for i in range(300))]
    line = lambda n: " ".join(r.choice(words) for _ in range(n))
    base = ["\n".join(line(r.randint(3, 25)) for _ in range(r.randint(1, 9))) for _ in range(25)]
    found = list(base) + [b.replace(" ", "  ") for b in base[:6]] + [base[0]] * 5
    found += [b + " " + line(1) for b in base[:5]] + [base[7] + "\n" + base[8], base[9][5:] + "\n" + base[7]]
    found += ["", None, "   ", "one", "one two", line(9000), "\0 a\0b", "same same same same"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids in shuffled order, columns with names that the operators use
    inside, and one document without an id."""
    rows = [(i, t, "d", "r", None) for i, t in enumerate(texts)] + [(None, texts[1], None, None, None)]
    random.Random(6).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.substring(exact_dedup.sha256(t), 1, 1)])
def test_exact_duplicates(docs, texts, digest):
    """Also with a digest that makes different texts collide."""
    groups = defaultdict(list)
    for i, text in [*enumerate(texts), (None, texts[1])]:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    expected = {i: (min(g)[2], len(g), i == min(g)[2]) for g in groups.values() for _, _, i in g}
    got = exact_dedup.exact_duplicates(docs, digest).collect()
    assert len(got) == len(expected)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected


def test_dropping_exact_duplicates_keeps_columns_and_one_of_repeated_rows(docs, nothing):
    twice = docs.unionByName(docs)
    kept = exact_dedup.drop_exact_duplicates(twice)
    assert kept.columns == docs.columns
    assert kept.count() == exact_dedup.exact_duplicates(docs).where("kept").count()
    assert exact_dedup.drop_exact_duplicates(nothing).count() == 0


def _windows(words, size=13):
    size = min(size, len(words))
    return [(i, tuple(words[i : i + size])) for i in range(len(words) - size + 1)] if words else []


def test_contamination(spark, docs, texts, nothing):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    passage = " ".join(words(texts[3])[2:20])
    items = [(1, passage), (2, texts[4]), (2, texts[5]), (3, "ONE two"), (4, "absent words"), (5, None), (6, ""), (None, "été")]
    owners = defaultdict(set)
    for item, text in items:
        for _, window in _windows(words(text)):
            owners[window].add(str(item) if item else None)
    got = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in owners}:
            for at in range(len(w) - size + 1):
                if match := owners.get(tuple(w[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= match
        row = got[i]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(found - {None}))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
        assert row.n_near_items >= row.n_items
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, empty).count() == docs.count()
    assert decontaminate.contamination(nothing, empty).count() == 0


def test_proximity_matches_find_reordered_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    moved = "start beta alpha gamma delta zeta epsilon eta theta iota kappa lambda nu mu end"
    docs = spark.createDataFrame([(1, moved), (2, "alpha and nothing else")], "doc_id long, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.n_near_items) for r in found.collect()} == {1: (0, 1), 2: (0, 0)}


def test_near_duplicates(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 3)  # makes buckets split
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got.pop(None)[1] == group[1]
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert simhash.drop_near_duplicates(docs).where("doc_id is not null").count() == len(set(group.values()))
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprint_does_not_depend_on_pieces(texts, monkeypatch):
    whole = [simhash.fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    assert [simhash.fingerprint(t) for t in texts] == whole


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(list(range(64)), 3)
    r = random.Random(1)
    for _ in range(20_000):
        difference = sum(1 << b for b in r.sample(range(64), 3))
        assert any(not m & difference for m in masks)


def without_repeats(rows):
    """Length, removed bytes, runs and kept bytes by looking at every string."""
    order = lambda i: suffix_dedup.NO_ID if i is None else i
    first = {}
    for i, data in rows:
        for at in range(len(data) - 49):
            first[data[at : at + 50]] = min(order(i), first.get(data[at : at + 50], order(i)))
    expected = {}
    for i, data in rows:
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < order(i):
                gone[at : at + 50] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return expected


def removals(docs):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()}


def test_repeated_strings(docs, texts, nothing):
    rows = [(i, (t or "").encode()) for i, t in enumerate(texts)] + [(None, texts[1].encode())]
    assert removals(docs) == without_repeats(rows)
    assert suffix_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("least", [10**9, 1, 30])
def test_runs_of_patterns_and_lines_with_other_text_around(spark, monkeypatch, least):
    """Also when some pieces, or all, count as common."""
    r = random.Random(12)
    noise = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    patterns = ["-", "=-", "ab. ", "0123456789" * 4, "a" * 30 + "b" * 25]
    run = lambda: (r.choice(patterns) * 400)[r.randint(0, 60) :][: r.choice([49, 50, 51, 80, 700])]
    texts = ["".join(noise(r.choice([0, 3, 60])) + run() for _ in range(r.randint(1, 6))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = suffix_dedup.common_pieces(docs, least, 1)
    assert (len(common) > 0) == (least < 10**9)
    monkeypatch.setattr(suffix_dedup, "common_pieces", lambda docs: common)
    assert removals(docs) == without_repeats([(i, t.encode()) for i, t in enumerate(texts)])


def test_ten_million_equal_characters(spark):
    stretch = np.full(1_000_000, ord("a"), np.uint8)
    one = np.array([len(stretch)]), np.array([1]), np.array([0])
    assert len(suffix_dedup.cut(stretch, *one)[0].text) < 200
    docs = spark.createDataFrame([(1, "b" + "a" * 60), (2, "c" + "a" * 10_000_000 + "d")], "doc_id long, text string")
    assert removals(docs) == {1: (61, 0, 0, b"b" + b"a" * 60), 2: (10_000_002, 10_000_000, 1, b"cd")}


def test_text_around_a_common_line_is_spread():
    """Strings at the edge of a common line choose a piece of their own text."""
    r = random.Random(13)
    noise = lambda: "".join(r.choice("abcdefghijklmnop") for _ in range(60))
    texts = [f"{noise()}{'-' * 30}{noise()}".encode() for _ in range(500)]
    lengths, ids = np.array([len(t) for t in texts]), np.arange(len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    pieces, places = np.unique(suffix_dedup.piece_hashes(suffix_dedup.next_eight(data)), return_counts=True)
    common = suffix_dedup.Common(pieces[places >= 10])
    assert len(common.hashes) > 1
    assert np.unique(suffix_dedup.cut(data, lengths, ids, ids * 0, common)[1], return_counts=True)[1].max() < 10


def test_buckets_tell_strings_apart_exactly():
    data = np.frombuffer(bytes(random.Random(3).choice(b"ab") for _ in range(3000)), np.uint8)
    numbers = suffix_dedup.buckets(data, 20)
    by_string, by_number = defaultdict(set), defaultdict(set)
    for i in range(len(data) - 20):
        by_string[data[i : i + 20].tobytes()].add(i)
        by_number[numbers[i]].add(i)
    assert sorted(map(sorted, by_string.values())) == sorted(map(sorted, by_number.values()))


def test_repeated_chunks(spark, docs, texts, nothing):
    passage = "\n".join(f"shared line number {i} with its own words" for i in range(40))
    rows = [(i, f"own start {i}\nsecond {i * 7}\n{passage}\nown end {i}") for i in range(4)]
    got = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed == 0
    for i in (1, 2, 3):
        left = got[i].text.split("\n")
        assert got[i].n_removed >= 30 and len(left) + got[i].n_removed == got[i].n_lines == 43
        assert {f"own start {i}", f"own end {i}"} <= set(left)
    result = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert len(result) == len(texts) + 1 and result[texts.index(None)].text == ""
    # Nothing disappears from the corpus: every line is still somewhere.
    lines = lambda found: {line for t in found for line in (t or "").split("\n")}
    assert lines(r.text for r in result.values()) == lines(texts)
    assert line_chunks.drop_repeated_chunks(nothing).count() == 0


def test_repeated_passages_go_whole_whatever_stands_around_them(spark, docs, texts):
    r = random.Random(8)
    passages = [[f"passage {p} line {i}" for i in range(n)] for p, n in enumerate([2, 2, 3, 4, 6])]
    rows = []
    for i in range(30):
        lines = [f"own {i} {k}" for k in range(r.randint(1, 4))]
        for passage in r.sample(passages, 2):
            lines += [*passage, f"own {i} after {passage[0]}"]
        rows.append((i, "\n".join(lines)))
    seen = set()
    got = {x.doc_id: x for x in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lines = text.split("\n")
        pairs = list(zip(lines, lines[1:]))
        gone = {at + k for at, pair in enumerate(pairs) if pair in seen for k in (0, 1)}
        seen |= set(pairs)
        assert got[i].text.split("\n") == [line for at, line in enumerate(lines) if at not in gone]
        assert got[i].n_removed == len(gone) and got[i].n_chunks_removed == sum(at - 1 not in gone for at in gone)


def test_braces_paragraph_breaks_and_shifted_passages(spark, monkeypatch):
    """Short repeats stay, and a passage goes whatever was put before it."""
    code = "int twice(int x) {\n    if (x) {\n        return %s;\n    }\n}\n\n\nint main() {\n    return %s;\n    }\n}"
    passage = "\n".join(f"{i}. a line that many documents share" for i in range(9))
    rows = [
        (1, code % ("2 * x", "twice(1)")),
        (2, code % ("x + x", "twice(2)")),
        (3, "para one.\n\n\npara two."),
        (4, "para three.\n\n\npara four."),
        (5, f"first\n\n{passage}\n\n\nlast"),
        (6, f"put\nbefore\n\n{passage}\n\n\nend"),
        (7, passage),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed, r.n_chunks_removed) for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert all(got[i] == (text, 0, 0) for i, text in rows[:5])
    assert got[6] == ("put\nbefore\n\n\n\nend", 9, 1)
    assert got[7] == ("", 9, 1)
    # With hashes that different lines share, their passages stay.
    monkeypatch.setattr(line_chunks, "_hash", lambda line: F.xxhash64(F.length(line)))
    assert all(r.n_removed == 0 for r in line_chunks.drop_repeated_chunks(docs).collect())


def _tokenizer(name):
    return tokens.definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_pieces_give_the_whole_texts_ids(texts, monkeypatch, name):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 50)
    odd = ["a  b", " x \n y\t z ", "<|endoftext|> a<|endoftext|>b", "\x1c a\x1cb \x85 c  d", "Σας ΟΔΟΣ Σ", "it's don 't", "1 234  5 ,. !"]
    encoder = tokens.PieceEncoder(_tokenizer(name))
    for text in [*texts, *odd]:
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert encoder.count(text) == len(ids)


def test_packing_is_a_round_trip(docs, texts, nothing):
    definition = _tokenizer("word_bpe_49k.json")
    encoder = tokens.PieceEncoder(definition)
    pieces = packing.pack(docs, definition, longest=64).toPandas()
    assert pieces.sequence_id.is_unique and (pieces.offset == 0).all()
    assert set(pieces.length) <= {1, 2, 4, 8, 16, 32, 64}
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert b"".join(own.ids) == encoder.encode(text) + b"\1\0\0\0"
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.doc_tokens == own.length.sum()).all()
    assert packing.pack(nothing, definition).count() == 0


def test_personal_data_by_form():
    """The numbers and addresses are made up."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    r = random.Random(2)
    parts = ["@", ".", "a", "b1", "255", "1.2", " ", "-", "+1", "(4)", "4111 1111 1111 1111", "x@y.example", "%", "300", ".1.1"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 30)))
        expected = [
            (m.start(), list(patterns).index(kind), kind, m.end())
            for kind, p in patterns.items()
            for m in re.finditer(p, text)
            if valid(kind, m[0])
        ]
        assert privacy.entities(text) == [(kind, a, b) for a, _, kind, b in sorted(expected)]


def test_revealing_words_are_found_and_clean_texts_left_alone(spark):
    """The person and the address are made up."""
    rows = [(i, f"note {i} says Zorbanek wrote from ann@mail.example on day {i * 31} about thing{i}") for i in range(8)]
    rows += [(100 + i, f"plain text number {i} about day {i} and note and other things on the way {i * 17}") for i in range(60)]
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in privacy.find_spans(docs).collect()}
    text = rows[3][1]
    named = {text[a:b]: kind for kind, a, b in found[3]}
    assert named["ann@mail.example"] == "email" and named["Zorbanek"] == "removed" and f"thing{3}" not in named
    assert all(not found[i] for i, _ in rows[8:]) and found[500] == []
    cleaned = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert "[EMAIL]" in cleaned[3] and "Zorbanek" not in cleaned[3] and cleaned[100] == rows[8][1]


def test_words_beside_a_single_mention_can_reveal_it(spark):
    """The people and addresses are made up."""
    r = random.Random(9)
    common = lambda n: " ".join(r.choice(["day", "note", "thing", "road", "and", "with", "from", "early"]) for _ in range(n))
    copied = f"{common(20)} Vintrell bob@mail.example {common(20)}"
    rows = [(0, f"{common(20)} Zorbanek ann@mail.example {common(20)}"), *((i, copied) for i in range(1, 5))]
    rows += [(100 + i, common(1000)) for i in range(100)]
    found = {x.doc_id: x.spans for x in privacy.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, name in enumerate(["Zorbanek", *["Vintrell"] * 4]):
        assert [(s.kind, rows[i][1][s.start : s.end]) for s in found[i]][0] == ("removed", name)
        assert len(found[i]) == 2


@pytest.mark.parametrize("gap", [" ", " " * 399, "/" * 400, " " * 5000])
def test_words_count_as_near_whatever_the_distance_in_characters(gap):
    """The person and the address are made up."""
    text = f"one two {'long' * 200} called Zorbanek{gap}ann@mail.example{gap}wrote"
    found = privacy.surroundings(text, privacy.entities(text))
    assert [term for _, _, term in found] == ["one", "two", "long" * 200, "called", "zorbanek", "wrote"]


def test_revealing_words_go_everywhere_in_a_document_with_the_data(spark):
    """The person and the address are made up."""
    r = random.Random(10)
    common = lambda n: " ".join(r.choice(["day", "note", "thing", "road", "and", "with", "from", "early"]) for _ in range(n))
    rows = [(i, f"About ZORBANEK\n{common(100)} Zorbanek ann@mail.example {common(100)} zorbanek") for i in range(4)]
    rows += [(4, f"Zorbanek {common(100)} ann@mail.example {common(20)}")]
    rows += [(100 + i, common(1000)) for i in range(100)]
    found = {x.doc_id: x.spans for x in privacy.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:5]:
        places = [(m.start(), m.end()) for m in re.finditer("(?i)zorbanek", text)]
        assert len(places) == (3 if i < 4 else 1)
        assert [(s.start, s.end) for s in found[i] if text[s.start : s.end].lower() == "zorbanek"] == places
    assert not any(found[i] for i, _ in rows[5:])


def test_quality_scores_on_held_out_rows(spark, docs, nothing):
    r = random.Random(4)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "ter", "son"]) for _ in range(r.randint(1, 4)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: " ".join(word() + "!!" for _ in range(60)) if r.random() < 0.5 else " ".join([word()] * 60)
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 450").selectExpr("doc_id", "int(doc_id % 3 > 0) label")
    learned = quality.train(table, labels)
    held = table.where("doc_id >= 450").select("doc_id", quality.score(F.col("text"), learned).alias("score")).collect()
    assert np.mean([(s >= 0.5) == (i % 3 > 0) for i, s in held]) > 0.97
    scores = [r.score for r in docs.select(quality.score(F.col("text"), learned).alias("score")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    unlearned = quality.train(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.score(F.col("text"), unlearned)).collect()} == {0.5}
    assert quality.drop_low_quality(nothing, labels).count() == 0


@pytest.mark.parametrize("piece_bytes", [7, 64, 9000])
def test_long_texts_have_the_same_vector(piece_bytes):
    r = random.Random(8)
    parts = ["ab", "ab ", "the ", "the ", "x", "9", "  ", "\n", "é", "--", "word word ", "z" * 50]
    for n in (30, 300, 6000):
        text = "".join(r.choice(parts) for _ in range(n)) + " end"
        whole = list(quality.NgramHasher().vectors([text]))[0]
        pieces = list(quality.NgramHasher(piece_bytes).vectors(["", text]))[-1]
        assert np.array_equal(whole[1], pieces[1][-len(whole[1]) :])
        assert np.allclose(whole[2], pieces[2][-len(whole[2]) :])


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">More</a></ul></nav><div class="cookie-notice"><p>We use cookies</div>
<article><h1>A &amp; B</h1><p>First   line<br>goes <b>o</b>n.<p>Second&nbsp;block with enough words to be read as text.
<aside class="related"><ul><li><a href="/c">Another story</a></li></ul></aside><p>Third block, which closes the article here.</p></article>
<section class="comments"><h2>Comments</h2><p>I do not agree with this.</p></section><form><label>Name</label></form>
<footer>&copy; Example</footer></body></html>"""


# The same kind of page with classes that tell nothing, made up for the test.
CODED_PAGE = """<html><body><div class="x1"><div class="x2"><a href="/">Menu</a></div><div class="x2"><a href="/n">News</a></div></div>
<div class="x3"><h1>Quiet harbour</h1><p>The harbour was quiet when the first boats came back that day.</p>
<p>Nobody on the quay had heard the news from the islands; R&<b>lt</b>; is no sign.</p></div>
<div class="x4"><div class="x5"><a href="/i">Imprint</a></div><div class="x5">All rights reserved by the harbour</div></div></body></html>"""


def test_main_text_of_pages(spark, tmp_path):
    rows = [(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, "u", "<nav>Home</nav>"), (5, None, "<p>Only a plain text that has no frame around it."), (6, "u", CODED_PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    np.savez(tmp_path / "model.npz", **page_text.learn(pages))
    model = dict(np.load(tmp_path / "model.npz"))
    got = {r.page_id: r.text for r in page_text.extract(pages, model).collect()}
    assert got[1] == (
        "A & B\nFirst line goes on.\nSecond block with enough words to be read as text.\nThird block, which closes the article here."
    )
    assert got[2] == got[3] == got[4] == "" and got[5].startswith("Only a plain")
    assert got[6] == (
        "Quiet harbour\nThe harbour was quiet when the first boats came back that day.\n"
        "Nobody on the quay had heard the news from the islands; R&lt; is no sign."
    )
    assert page_text.extract(pages.limit(0)).count() == 0


def test_labeller_gradients():
    """Against differences of the loss."""
    r = np.random.default_rng(1)
    model = {k: v.astype(np.float64) * 5 for k, v in page_text.new_model(r).items()}
    x = (r.random((3, 5, page_text.SIZE)) < 0.01).astype(np.float64)
    lengths, labels = np.array([5, 3, 1]), (r.random((3, 5)) < 0.5).astype(float)

    def loss():
        p = page_text._forward(model, x, lengths)[0]
        real = np.arange(5) < lengths[:, None]
        return -(np.where(labels > 0, np.log(p), np.log(1 - p)) * real).sum() / real.sum()

    found = page_text.gradients(model, x, lengths, labels)
    for name, weights in model.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weights.shape)
        weights[at] += 1e-3
        up = loss()
        weights[at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - found[name][at]) < 1e-3
        weights[at] += 1e-3


def test_made_up_layouts_label_every_block():
    r = random.Random(9)
    for _ in range(200):
        page, labels = page_blocks.made_up_page(["some words of text", "other & words"], r)
        assert len(page_blocks.blocks(page)) == len(labels)


def test_pipeline(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    kept = {r.doc_id: r.text for r in docs.collect() if r.doc_id in set(packed.doc_id)}
    assert 0 < len(kept) < docs.count()
    digests = [hashlib.sha256("".join((t or "").split()).encode()).digest() for t in kept.values()]
    assert len(set(digests)) == len(digests)
    assert (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()


def test_job_columns(spark, sf0001):
    expected = {
        jobs.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
        jobs.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
        jobs.near_duplicates: "doc_id fingerprint component_id",
        jobs.quality_scores: "doc_id held_out score predicted",
        jobs.token_counts: "doc_id n_bytes n_tokens over_limit",
        jobs.without_repeated_strings: "doc_id n_bytes n_removed n_spans kept_sha256",
        jobs.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
        jobs.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    }
    for job, columns in expected.items():
        assert set(columns.split()) <= set(job(spark, sf0001).columns)
