"""Operators with one result per document, against plain single-document versions."""

import random

import plain
import pytest
from pyspark.sql import functions as F

from revlens.llm import disclosure, divergence_rules, line_dedup, run_length_index, token_groups

# Made-up texts: ordinary prose, copies, odd white space, and personal data invented for the test.
random.seed(5)
VOCABULARY = ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "river", "stone", "Élan", "maison", "garden",
              "winter", "quick", "brown", "über", "light", "señal", "night"]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) + (".\n" if r.random() < 0.06 else "") for _ in range(n))


BASE = prose(160, 1)
ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace("river", "lake", 1)), (4, BASE + " and one more word"), (5, None), (6, ""), (7, "  \n\t\n"),
    (8, "two words"), (9, "Two  WORDS"), (10, "\x0bshared line of text here\r\nShared Line of Text here\nshort\nshort"),
    (11, "  shared line of text here \nother\n"), (12, prose(400, 2)), (13, prose(90, 3) + BASE[200:500] + prose(90, 4)),
    (14, "mail a.b@mail.example.com, c@x.y.z. or 1.2.3.4.5 and 999.1.1.1, 4111 1111-1111 1111 x +1 (555) 010-9999 +12 3"),
    (15, "é" * 120 + "a" * 700), (16, "4111111111111111" + " 1" * 4000), (17, "word " * 300), (18, "#*$%&|<>" * 40), (19, prose(60, 9) + "\n" + prose(60, 9)),
]


def test_line_dedup(documents):
    got = line_dedup.dedup_lines(documents(ROWS)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain.line_dedup(ROWS)


def test_line_dedup_odd_rows(documents):
    docs = documents([(None, "a line without an id\nx"), (1, "a line without an id"), (1, "a line without an id"), (2, "plain")])
    docs = docs.withColumn("key", F.lit("clash")).withColumn("lines", F.lit(1))
    got = line_dedup.dedup_lines(docs)
    assert got.count() == 4 and got.agg(F.sum("n_dropped")).first()[0] == 0
    assert got.select("document.*").columns == docs.columns
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_personal_data(documents):
    found = disclosure.find_spans(documents(ROWS))
    got = {r.key.id: [(s.kind, s.start, s.end) for s in r.entities] for r in found.collect()}
    for i, text in ROWS:
        want = plain.personal_data(text)
        assert plain.sha(",".join(f"{k}:{a}:{b}" for k, a, b in got[i])) == want[-1], i
    assert {k for k, _, _ in got[14]} == {"email", "ip", "card", "phone"}


def test_terms_that_reveal_an_address(documents):
    # An invented name stands beside an invented address in four documents, and the weather in all.
    rows = [(i, f"weather report. Zebulon writes from z{'q'}@mail.example.com today {prose(30, i)}") for i in range(4)]
    rows += [(i, f"weather report today {prose(30, i)}") for i in range(4, 60)]
    clean = {r.document.doc_id: r.clean_text for r in disclosure.sanitise(documents(rows)).collect()}
    assert all("Zebulon" not in clean[i] and "[EMAIL]" in clean[i] and "weather" in clean[i] for i in range(4))
    assert all(clean[i] == t for i, t in rows[4:])


def test_revealing_terms_are_masked_wherever_they_stand(documents):
    # An invented name stands beside an invented address in four documents; a later paragraph and a fifth document repeat it.
    rows = [(i, f"Zebulon writes from z{'q'}@mail.example.com today {prose(60, i)}\n\nSo ZEBULON, not Zebulons, said.") for i in range(4)]
    rows += [(4, "Élan 𝒳 zebulon-zebulon"), (4, "Élan 𝒳 zebulon-zebulon")] + [(i, f"today {prose(30, i)}") for i in range(5, 300)]
    clean = [(r.document.doc_id, r.clean_text) for r in disclosure.sanitise(documents(rows)).collect()]
    assert sorted(clean)[4:] == [(4, "Élan 𝒳 [TERM]-[TERM]")] * 2 + rows[6:]
    assert all(t.endswith("\n\nSo [TERM], not Zebulons, said.") and t.startswith("[TERM] ") for i, t in clean if i < 4)


def test_quality_counts(documents):
    got = {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in divergence_rules.judge(documents(ROWS)).collect()}
    assert got == {i: plain.quality(t) for i, t in ROWS}


def test_quality_drops_what_strays_and_keeps_prose(documents):
    words = sorted({w for v in divergence_rules.COMMON_WORDS.values() for w in v[:8]} | {"garden", "winter", "river"})
    good = [(i, " ".join(random.Random(i).choices(divergence_rules.COMMON_WORDS["en"] + words, k=150))) for i in range(30)]
    bad = [(99, "".join(c + "#%" for c in good[0][1]))]
    got = {r.id: r.kept for r in divergence_rules.judge(documents(good + bad)).collect()}
    assert all(got[i] for i, _ in good) and not got[99]
    assert divergence_rules.judge(documents(good).limit(0)).count() == 0


def test_quality_keeps_prose_of_languages_without_a_reference(documents):
    # made-up sentences of Russian words
    russian = "зима река сад камень ночь свет дом лес поле снег ветер город".split()
    rows = [(i, " ".join(random.Random(i).choices(russian, k=150))) for i in range(5)] + [(9, "сад " * 200), (10, None)]
    english = [(i, prose(200, i)) for i in range(20, 40)]
    docs = documents(english).union(documents(rows, lang="ru"))
    got = {r.id: r.kept for r in divergence_rules.judge(docs).collect()}
    assert all(got[i] for i in range(5)) and not got[9] and not got[10]


def test_similar_documents(documents):
    near = [(100 + k, " ".join(w if i not in (k * 7, k * 11 % 150) else f"new{k}" for i, w in enumerate(BASE.split()))) for k in range(12)]
    rows = ROWS + near
    got = {r.id: (r.n_shingles, r.component_id) for r in token_groups.link_similar(documents(rows)).collect()}
    assert got == plain.similar_components(rows)


@pytest.mark.parametrize("crowded", [2, 1000])
def test_repeated_passages(documents, crowded):
    near = [(200 + k, BASE[:300] + f" edit {k} " + BASE[300 + k:]) for k in range(4)]
    rows = ROWS + near
    got = run_length_index.remove_repeats(documents(rows), crowded=crowded).select(
        "id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain.repeated_bytes(rows)


def test_no_index_holds_all_neighbourhoods_of_a_common_passage(documents, monkeypatch):
    rows = [(i, prose(40, 100 + i) + f"{i * 7919 % 1000:03}" + BASE[:420] + f"{i * 104729 % 1000:03}" + prose(40, 500 + i)) for i in range(60)]
    most, index = [], run_length_index._matches

    def watched(blocks, length):
        most.append(blocks.groupBy("anchor").agg(F.count_distinct("block").alias("n")).agg(F.max("n")).first()[0])
        return index(blocks, length)

    monkeypatch.setattr(run_length_index, "_matches", watched)
    got = run_length_index.remove_repeats(documents(rows), crowded=20).select(
        "id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain.repeated_bytes(rows)
    assert max(most) < 20


def test_longest_matches_of_small_strings():
    r = random.Random(3)
    for _ in range(60):
        strings = [bytes(r.choice(b"ab") for _ in range(r.randint(0, 12))) for _ in range(r.randint(1, 4))]
        index = run_length_index.RunLengthIndex(strings)
        got = index.longest_matches()
        places = [(k, i) for k, s in enumerate(strings) for i in range(len(s))]
        for k, i in places:
            a = strings[k][i:]
            best = max((n for l, j in places if (l, j) != (k, i) for n in range(len(a) + 1) if strings[l][j:j + n] == a[:n]), default=0)
            assert got[index.first[k] + i] == best


def test_personal_data_in_very_long_runs(documents):
    # Invented addresses at the end of, right after and between long unbroken runs.
    rows = [(1, "x" * 1_000_000 + "@mail.example.com"), (2, "y" * 1_000_000 + " a@b.example_c@d.example"), (3, "1" * 1_000_000 + " 1.2.3.4.5.6.7.8")]
    found = disclosure.find_spans(documents(rows))
    got = {r.key.id: [(s.kind, s.start, s.end) for s in r.entities if s.kind != "phone"] for r in found.collect()}
    assert got == {1: [("email", 0, 1_000_017)], 2: [("email", 1_000_001, 1_000_012), ("email", 1_000_012, 1_000_024)],
                   3: [("ip", 1_000_001, 1_000_008), ("ip", 1_000_009, 1_000_016)]}
