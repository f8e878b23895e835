"""Quality rules, source differences and vector codes against plain versions.
All texts and vectors are made up by the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import jobs, rule_ledger, term_shares, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(11)
    words = ["the", "Of", "and", "Straße", "ÉTÉ", "x1", "#tag", "a|b", " ", *("w%d" % i for i in range(40))]
    line = lambda n: " ".join(r.choice(words) for _ in range(n))
    found = ["\n".join(line(r.randint(1, 12)) for _ in range(r.randint(1, 9))) for _ in range(60)]
    found += ["a b c d e f a b c d e g", "x\n x\nx\n\n \nx", "same " * 30, "a b c d e\na b c d e", "# # #\tb\vc\fd"]
    return found + [found[0], "", None, "   \n\n", line(30_000), "one", "\0 a\0b"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Documents and embeddings with missing values, as the jobs read them."""
    path = str(tmp_path_factory.mktemp("corpus"))
    r = random.Random(12)
    rows = [(i, t, r.choice(["en", "en", "de", None]), r.choice(["a", "a", "b", "ü", None]), "x") for i, t in enumerate(texts)]
    rows += [(900, "", "xx", "lonely", "x"), (901, "rare", "yy", "a", "x"), (902, None, "yy", "b", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, failed string").repartition(5).write.parquet(
        f"{path}/documents.parquet"
    )
    g = np.random.default_rng(13)
    centers = g.normal(size=(40, 8))
    vectors = [[float(np.float32(x)) for x in centers[i % 40] + g.normal(size=8) * 0.3] for i in range(900)]
    vectors[5:9] = [vectors[1]] * 4
    odd = [None, [None] * 8, [1.0] * 7 + [float("nan")], [float("inf")] * 8, [float("-inf")] + [0.0] * 7]
    kept = [(i * 3, v, r.choice([None, 1, 2, 3])) for i, v in enumerate(vectors)]
    rows = kept + [(i * 3 + 1, v, 1) for i, v in enumerate(odd)]
    r.shuffle(rows)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4).write.parquet(f"{path}/embeddings.parquet")
    return path, kept


def _measure(text):
    """Words by pattern, repeats by comparing all windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_rule_verdicts(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.rule_verdicts(spark, folder[0]).collect()}
    assert len(got) == len(texts) + 3
    for i, text in enumerate(texts):
        n, chars, symbols, dup_lines, repeated = _measure(text)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _measure(text), text
        assert row.base_failed == (n < 10 or 100 * repeated > 20 * n)
        lines = len([line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")])
        failed = row.base_failed or 10 * symbols > n or 2 * dup_lines > lines or chars < 2 * n
        assert row.kept == (not failed)


def test_policies_read_only_the_masks(spark, folder, monkeypatch):
    entries = rule_ledger.ledger(spark.read.parquet(f"{folder[0]}/documents.parquet"))
    assert entries.columns == ["doc_id", "lang", "source", *rule_ledger.MEASURES, "failed"]
    rows = entries.collect()
    for policy, rules in rule_ledger.POLICIES.items():
        got = {r.rule: (r.n_failed, r.n_only) for r in rule_ledger.ablation(entries, policy).collect()}
        bits = {rule: 1 << i for i, rule in enumerate(rule_ledger.RULES)}
        whole = sum(bits[r] for r in rules)
        assert got == {
            r: (sum(x.failed & bits[r] > 0 for x in rows), sum(x.failed & whole == bits[r] for x in rows)) for r in rules
        }
        assert entries.where(rule_ledger.passes(policy)).count() == sum(x.failed & whole == 0 for x in rows)
    assert rule_ledger.ledger(spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)).count() == 0


def test_perfect_hash_has_no_gaps_and_knows_its_words():
    for size in (1, 2, 7, 1500):
        words = [b"w%d" % i for i in range(size)]
        shifts, stored = term_shares.perfect_hash(words)
        assert sorted(stored) == sorted(words)
        table = pa.table({"shards": [1], "shard": [0], "shifts": [shifts], "terms": pa.array([stored], pa.list_(pa.binary()))})
        found = term_shares.Vocabulary(table).find(words + [b"strange%d" % i for i in range(size)])
        assert [stored[p] for p in found[:size]] == words
        assert (found[size:] == -1).all()


@pytest.mark.parametrize("small, sent", [(False, None), (True, 10**6), (True, 0)])
def test_source_divergence(spark, folder, monkeypatch, small, sent):
    """Also with tiny shards, a vocabulary that is too large to be sent, and
    counts handed on at once."""
    if small:
        for name, value in {"SHARD_TERMS": 5, "SENT_BYTES": sent, "HELD_WORDS": 20, "HELD_PLACES": 20}.items():
            monkeypatch.setattr(term_shares, name, value)
    docs = [tuple(x or "" for x in r) for r in spark.read.parquet(f"{folder[0]}/documents.parquet").select("lang", "source", "text").collect()]
    split = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
    expected = set()
    for lang in {d[0] for d in docs}:
        own = [(source, Counter(split(text))) for l, source, text in docs if l == lang]
        seen = Counter(t for _, c in own for t in c)
        kept = sorted((t for t in seen if seen[t] >= 3), key=str.encode)
        counts = defaultdict(Counter)
        for source, c in own:
            counts[source].update({t: n for t, n in c.items() if seen[t] >= 3})
            counts[source] += Counter()
            counts[None].update({t: n for t, n in c.items() if seen[t] >= 3})
        p = {s: [1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept] for s, c in counts.items()}
        f = lambda a, b: (a - b) ** 2 // b
        for s in set(p) - {None}:
            pairs = [(-sum(map(f, p[s], p[o])), o.encode()) for o in set(p) - {None, s}]
            terms = [(-f(a, b), t.encode()) for a, b, t in zip(p[s], p[None], kept) if counts[s][t] and a > b]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                expected |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(rows, 1)}
    got = [tuple(r) for r in jobs.source_divergence(spark, folder[0]).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_source_divergence_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert term_shares.divergence(nothing).count() == 0


def test_shares_stay_exact_for_very_large_counts():
    counts, total = np.array([0, 12_345_678_901_234, 9_000_000_000_000_000 - 2]), np.array(9_000_000_000_000_000)
    assert term_shares.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total) for c in counts]


def test_compressed_vectors(spark, folder):
    path, kept = folder
    kept = sorted(kept, key=lambda r: r[0])
    x = np.floor(np.array([v for _, v, _ in kept], float) * 1024).astype(np.int64).reshape(len(kept), 4, 2)
    books = x[:256].swapaxes(0, 1).copy()
    for last in [False] * 4 + [True]:
        square = ((x[:, :, None, :] - books[None]) ** 2).sum(3)
        code = square.argmin(2)
        if not last:
            for part in range(4):
                for entry in range(256):
                    mine = x[code[:, part] == entry, part]
                    if len(mine):
                        books[part, entry] = mine.sum(0) // len(mine)
    error = square.min(2).sum(1)
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in jobs.compressed_vectors(spark, path).collect()}
    assert got == {
        i: ("".join("%02x" % c for c in cs), int(e), by_label[label], digest) for (i, _, label), cs, e in zip(kept, code, error)
    }


def test_few_or_no_vectors(spark):
    schema = "embedding array<double>, vec_id long, code string"
    few = spark.createDataFrame([([0.5, 1.0, 1.5, 2.0], 2, "x"), ([0.5, 1.0, 1.5, 2.0], 2, "y"), ([1.0], 3, "z")], schema)
    coded, books = vector_codes.compress(few)
    assert sorted(map(tuple, coded.select("vec_id", "code", "codes", "error").collect())) == [(2, "x", [0] * 4, 0), (2, "y", [0] * 4, 0)]
    assert vector_codes.compress(few.limit(0))[0].count() == 0
