"""Periodic runs, spelling variants and near-duplicate vectors, against plain versions on small made-up rows."""

import random

import numpy as np
import pytest

from revlens.llm import periodic_runs, spelling_variants, vector_links


def plain_runs(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(shortest, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    r = random.Random(1)
    for _ in range(1500):
        words = [r.randrange(r.choice([1, 2, 3, 5, 20])) for _ in range(r.randint(0, 80))]
        if words and r.random() < 0.5:
            a = r.randrange(len(words))
            p = r.randint(1, max(1, len(words) // 3))
            words = [*words[:a], *(words[a + (i - a) % p] for i in range(a, len(words)))]
        shortest = r.choice([5, 6, 12])
        got = [tuple(x) for x in periodic_runs.periodic_runs(np.array([*words, 99]), shortest).tolist()]
        assert got == plain_runs(words, shortest)


def test_runs_of_texts(documents):
    rows = [(1, "start " + "la la di " * 5 + "end"), (2, None), (3, ""), (4, "\x0b \n"), (5, "ho " * 300_000), (6, "ho " * 11), (7, "ho " * 12),
            (7, "ho " * 12), (None, "a\xa0b c " * 6)]
    docs = documents(rows).withColumnsRenamed({"lang": "runs", "source": "id"})
    got = {}
    for x in periodic_runs.find_runs(docs).collect():
        got.setdefault(x.id, []).append(([tuple(r) for r in x.runs], x.collapsed))
    assert got[1] == [([(1, 15, 3)], "start la la di end")]
    assert got[2] == got[3] == got[4] == [([], "")]
    assert got[5] == [([(0, 300_000, 1)], "ho")] and got[6] == [([], " ".join(["ho"] * 11))]
    assert got[7] == [([(0, 12, 1)], "ho")] * 2 and got[None] == [([(0, 12, 2)], "a\xa0b c")]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    # two runs as long as each other: the first one is reported
    two = periodic_runs.run_report(documents([(1, "a b " * 7 + "x " + "c d " * 7)])).first()
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (2, 0, 14, 2, 7000)


def plain_variants(counts, ratio):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    beside = {a: [b for b in counts if near(a, b)] for a in counts}
    form = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in beside.items() if bs}
    form = {a: b for a, b in form.items() if counts[b] >= ratio * counts[a]}
    out = {}
    for a in counts:
        root = a
        while root in form:
            root = form[root]
        out[a] = (form.get(a), root, counts[a], len(beside[a]), counts.get(form.get(a)))
    return out


def test_variants_equal_a_plain_search(documents):
    r = random.Random(3)
    stems = ["".join(r.choices("abé", k=r.randint(6, 10))) for _ in range(60)] + ["z" * 6000 + "a" * 60, "q" * 45 + "abcdefgh"]
    words = set(stems)
    for stem in stems * 4:  # invented typing errors
        i = r.randrange(len(stem))
        words.add(r.choice([stem[:i] + stem[i + 1:], stem[:i] + "b" + stem[i + 1:], stem[:i] + "a" + stem[i:]]))
    counts = {w: r.choice([1, 2, 3, 20, 400]) for w in sorted(words)}
    rows = [(i, f"{w.upper() if w.isascii() else w}, x1 ") for i, (w, n) in enumerate(counts.items()) for _ in range(n)]
    rows += [(None, None), (0, ""), (0, "short")]
    got = {x.word: tuple(x)[1:] for x in spelling_variants.group_variants(documents(rows)).collect()}
    assert got == plain_variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}, 10)
    assert spelling_variants.group_variants(documents(rows).limit(0)).count() == 0


@pytest.mark.parametrize("shard", [vector_links.SHARD, 60])
def test_vector_links_equal_all_comparisons(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_links, "SHARD", shard)
    monkeypatch.setattr(vector_links, "QUERIES", shard)
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] * (i % 5 + 1) + r.normal(size=16) * (0.3 if i % 3 else 3)).tolist(), i % 2) for i in range(500)]
    rows += [(500 + i, rows[7][1], 1) for i in range(120)]  # a group of equal vectors
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, rows[7][1][:8]]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, rows[7][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as row", "2 as part", "3 as n")
    got = {x.id: tuple(x)[1:] for x in vector_links.link_vectors(table).collect()}
    assert len(got) == len(rows) and all(got[i] == (0, i, True) for i in (*range(900, 907), 950))
    found = wanted = 0
    for label in (0, 1):
        ids = np.array([i for i, _, k in rows if k == label and i < 900])
        unit = np.array([v for i, v, k in rows if k == label and i < 900])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        links = unit @ unit.T >= 0.93 - 1e-12
        np.fill_diagonal(links, False)
        root = ids.copy()
        for _ in ids:
            root = np.minimum(root, np.where(links, root, 10 ** 6).min(1))
        found += sum(got[i][0] for i in ids.tolist())
        wanted += int(links.sum())
        assert all(got[i][0] <= n for i, n in zip(ids.tolist(), links.sum(1)))
        if shard > len(ids):
            assert all(got[i] == (n, c, i == c) for i, n, c in zip(ids.tolist(), links.sum(1).tolist(), root.tolist()))
    assert found >= 0.95 * wanted > 0
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_repeated_vectors_without_ids(spark):
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (3, [2.0, 4.0], 1), (3, [-1.0, 0.0], 1)]
    got = sorted(map(tuple, vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()), key=str)
    assert got == sorted([(None, 2, 3, False), (None, 2, 3, False), (3, 2, 3, True), (3, 0, 3, True)], key=str)
