"""Word and phrase operators against plain versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from eolaudit.llm import collocations, licenses, spelling

DOCS = "doc_id long, text string, lang string, rank string"  # rank also names a result column
ODD = [(None, "no id", None, "x"), (900, None, "en", None), (901, "", "en", None), (902, " \n\t", None, None),
       (903, "x" * 200_000, "en", None), (904, "é ﬁ 😀 " * 900, "fr", None), (905, "same", "en", ""), (905, "same", "en", "")]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain_phrases(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        ranked = []
        for p in found.keys() - covered:
            score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            yield lang, k + 1, p.decode(), -a, left, right, n, -score


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["new", "York", "of", "the", "City,", "state.", "ümlaut", "a", "\x00b", "é\x85"] + [f"w{i}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(words, range(30, 0, -1), k=200)) + "\tNew york of" * 3, rng.choice(["en", "de", None]), "")
            for i in range(40)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    want = set(_plain_phrases(rows, 10, 25))
    for size in (collocations.TABLE_SIZE, 40, 1):  # parts beyond the table are counted under their text
        assert {tuple(r) for r in collocations.collocations(docs, top=25, table_size=size).collect()} == want
    assert collocations.collocations(docs.filter("false")).count() == 0


def test_tiles_count_every_pair():
    ids = np.random.default_rng(5).zipf(1.3, 300_000).clip(max=3000).astype(np.int32) - 2
    pairs, counts = collocations.count_tiles(ids)
    want = Counter((a, b) for a, b in zip(ids.tolist(), ids[1:].tolist()) if a >= 0 and b >= 0)
    assert {(p >> 32, p & (1 << 32) - 1): n for p, n in zip(pairs.tolist(), counts.tolist())} == want
    assert len(collocations.count_tiles(np.array([-1], np.int32))[0]) == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 9_000_000_000_007, 8_000_000_000_009
    df = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert df.select(collocations._score("a", "l", "r")).head()[0] == 10**6 * a * a // (left * right)


def _plain_variants(texts, times=10):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _lower(t)))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}

    def near(w, v):
        if len(w) == len(v):
            return sum(a != b for a, b in zip(w, v)) == 1
        w, v = sorted((w, v), key=len, reverse=True)
        return len(w) == len(v) + 1 and any(w[:i] + w[i + 1 :] == v for i in range(len(w)))

    others = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= times * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, n[w], len(others[w]), form.get(w), n.get(form.get(w)), root


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(6)
    base = ["aaaaaaaa", "Example", "straÿe×àé", "committee", "abcdabcd", "z" * 40] + ["".join(rng.choices("abc", k=8)) for _ in range(60)]
    texts = []
    for k, w in enumerate(base):
        texts.append(f"{w}, " * (3000 if k < 3 else 2 + k))
        for times in (2, 25, 260):  # variants of variants
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + "b" + w[i:], w[:i] + "ö" + w[i + 1 :]])
            texts.append(f"{w}-1" * times)
    rows = [(i, t, "", "") for i, t in enumerate(texts)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    want = set(_plain_variants([r[1] for r in rows]))
    assert any(form != root for *_, form, _, root in want if form)
    for size in (spelling.BLOCK_WORDS, 20):
        got = spelling.group_variants(docs, block_words=size).select("word", "n", "n_near", "form", "form_n", "root")
        assert {tuple(r) for r in got.collect()} == want
    assert spelling.group_variants(docs.filter("false")).count() == 0


def test_license_names_equal_a_plain_search(spark):
    rng = random.Random(7)
    words = ["MIT", "License", "license,", "apache", "General", "public", "the", "x"]
    rows = [(i, " ".join(rng.choices(words, k=80)), "", "") for i in range(50)] + ODD
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS), into="rank").collect()
    assert len(found) == len(rows)
    for r in found:
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(r["text"]))
        want = {(i, name.label) for name in licenses.NAMES for i in range(len(plain))
                if plain[i : i + len(name.text.split())] == name.text.split()}
        assert r["rank"]["n_words"] == len(plain)
        assert {(h["start"], h["label"]) for h in r["rank"]["hits"] if h["named"]} == want
    assert licenses.find_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_notices_are_found_with_edits_but_not_without_their_key_phrase(spark):
    grant = licenses.NOTICES[0].text
    texts = {
        1: (f"a b {grant} c", ["mit"]),
        2: (grant.replace("hereby granted", "hereby freely granted").replace("person", "one"), ["mit"]),
        3: (grant.replace("free of charge", "for some money"), []),
        4: ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        5: ("permission to license the software files of any person", []),
        6: (f"{grant} and more text. {grant}", ["mit", "mit"]),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id int, text string")
    for r in licenses.find_licenses(docs).collect():
        assert [h["label"] for h in r["licenses"]["hits"]] == texts[r["doc_id"]][1], r["doc_id"]
