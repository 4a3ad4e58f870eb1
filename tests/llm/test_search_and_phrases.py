"""Ranked search, near-duplicates and phrases against brute force over small tables made up for the tests."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from clickwise.llm import near_duplicates, phrases, text_search

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("ba", "de", "fi", "go", "hu")]
DOCUMENTS = "doc_id long, text string, lang string, score string, rank int, a string, component_id string"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Texts by id: copies, near copies, skewed words, and null, empty, very long and odd ones."""
    draw = np.random.default_rng(3)
    found = {0: None, 1: "", 2: " \n\t", 3: "Kaba", 4: "kaba", 5: "Über ÜBER straße, kaba! 你好 你好\x00x", 6: "the_end kaba-lode 12.5%"}
    for i in range(80):
        found[10 + i] = " ".join(draw.choice(WORDS, draw.integers(1, 90), p=np.arange(1, 31) / 465)) + draw.choice([".", "", "\nKaba lode."])
    for i in range(40):  # near copies with up to six words changed, so that some link only through others
        words = found[40 + i % 3].split() + ["end"] * 30
        for place in draw.choice(len(words), i % 7, replace=False):
            words[place] = f"new{i}"
        found[100 + i] = " ".join(words)
    found[200] = " ".join(draw.choice(WORDS, 60_000))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names the operators use themselves, and a row without an id."""
    rows = [(i, text, ("en", "de", None)[i % 3], "x", 1, "a", "c") for i, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def test_search_finds_what_scoring_every_text_finds(spark, texts, documents):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    queries = {1: "kaba lode mifi", 2: "Kaba, kaba KABA end", 3: "你好 über", 4: "unheard", 5: None, 6: " ".join(WORDS)}
    terms = {i: Counter(re.findall(pattern, lowered(text))) for i, text in texts.items()}
    count, total = sum(bool(t) for t in terms.values()), sum(sum(t.values()) for t in terms.values())
    held = Counter(term for t in terms.values() for term in t)
    expected = []
    for item, query in queries.items():
        scores = {}
        for i, t in terms.items():
            norm = 10 + 90 * sum(t.values()) * count // total
            scores[i] = sum(
                floor(1000 * log((2 * count + 2) / (2 * held[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * norm))
                for w in set(re.findall(pattern, lowered(query))) if t[w]
            )
        best = sorted((-score, i) for i, score in scores.items() if score)[:10]
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    items = spark.createDataFrame(list(queries.items()), "item_id long, text string")
    for block_terms in (text_search.BLOCK_TERMS, 8):
        rows = text_search.search_texts(documents, items, block_terms=block_terms).collect()
        assert sorted(map(tuple, rows)) == expected


def test_closing_the_accumulators_loses_no_good_text():
    draw = np.random.default_rng(5)
    for _ in range(200):
        lists = [(np.sort(draw.choice(50, size, replace=False)), draw.integers(0, high, size)) for size, high in ((3, 90), (9, 40), (30, 20), (45, 4))]
        exact = np.zeros(50, np.int64)
        for holders, gain in lists:
            exact[holders] += gain
        found, scores = text_search.accumulate(lists, 50, 5)
        assert (scores == exact[found]).all()
        ids = np.arange(50)
        assert found[text_search.best_of(scores, found, 5)].tolist() == [i for i in text_search.best_of(exact, ids, 5) if i in set(found)]
        assert sorted(scores)[-5:] == sorted(exact)[-5:]


def test_odd_cells_never_overstate_how_much_two_sets_differ():
    draw = np.random.default_rng(7)
    for size in (1, 30, 400, 5000):
        first, second, shared = (draw.integers(0, 2**63, n, np.uint64) for n in (size, size // 4, size))
        a, b = near_duplicates.odd_cells([np.append(first, shared), np.append(second, shared)])
        different = int(np.bitwise_count(a ^ b).sum())
        assert different <= len(first) + len(second)
        assert size > 30 or different >= 0.9 * (len(first) + len(second))


def test_near_duplicates_link_as_by_brute_force(spark, texts, documents):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(len(words) - 1, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert len(links) > 100
    rows = near_duplicates.find_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "A B C")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.find_duplicates(rows).collect()), key=str) == [
        (7, 2, 7, True), (7, 2, 7, True), (9, 2, 7, False), (None, 2, 7, True)
    ]
    query = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in text_search.search_texts(rows, query).orderBy("rank").collect()] == [(1, 7), (2, 7), (3, 9)]


def phrases_by_brute_force(rows, least, share, best):
    counts, totals, found = {}, Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= share * a for q, b in frequent.items()):
                continue
            score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_phrases_are_those_of_a_full_count(texts, documents):
    expected = phrases_by_brute_force([(text, ("en", "de", None)[i % 3]) for i, text in texts.items()], 10, 50, 300)
    assert {row[0] for row in expected} == {"en", "de", "und"}
    for sample_texts in (10_000, 15, 0):  # a small sample misses much, and further passes make up for it
        found = phrases.find_phrases(documents, best=300, sample_texts=sample_texts)
        assert sorted(map(tuple, found.collect())) == expected


def test_empty_tables_give_empty_results(spark, documents):
    none, queries = documents.limit(0), spark.createDataFrame([(1, "kaba")], "item_id long, text string")
    assert near_duplicates.find_duplicates(none).count() == 0
    assert phrases.find_phrases(none).count() == 0
    assert text_search.search_texts(none, queries).count() == 0
    assert text_search.search_texts(documents, queries.limit(0)).count() == 0
