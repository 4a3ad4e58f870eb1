"""Operators that choose documents and pages, against brute force and cases made up for the tests."""

import re

import numpy as np
from pyspark.sql import functions as F

from clickwise.llm import decontamination, html_text, language_profiles, quality_rules, similar_texts, url_reputation

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ro", "su", "ti") for b in ("ba", "de", "fi", "go", "hu", "ja", "ke", "li")]


def _text(seed: int, words: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, words).tolist()


def test_similar_texts_link_as_by_brute_force(spark):
    base, texts = _text(1, 60), {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: " ".join(_text(2, 50))}
    for i in range(30):  # copies with one to five words changed, so that some link only through others
        words = list(base)
        for place in np.random.default_rng(i).choice(60, 1 + i % 5, replace=False):
            words[place] = f"new{i}"
        texts[10 + i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for crowd in (similar_texts.CROWD, 3):
        rows = similar_texts.link_texts(df, crowd=crowd).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in texts}


def test_pairs_of_unequal_length_are_linked(spark):
    """Many pairs of 96 and 110 shingles, of which they share 91 to 93: 79 % to 82 % of all they have."""
    texts, expected = {}, {}
    for i in range(60):
        shared = 91 + i % 3
        words = [f"{word}{i}x{k}" for k, word in enumerate(_text(i, 220))]
        same, ends = words[: shared + 4], (words[110 : 206 - shared], words[150 : 260 - shared])
        texts |= {2 * i + k: " ".join(same + end) for k, end in enumerate(ends)}
        similar = 100 * shared >= 80 * (96 + 110 - shared)
        expected |= {2 * i: (96, 2 * i), 2 * i + 1: (110, 2 * i + (not similar))}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = similar_texts.link_texts(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_reordered_passages_are_found(spark):
    passage, other = _text(3, 40), _text(4, 200)
    turned = passage[20:] + ["between"] + [w.upper() + "," for w in passage[:20]]
    docs = [(1, " ".join(other[:90] + turned + other[90:])), (2, " ".join(other)), (3, " ".join(other + passage[:12])), (4, None)]
    leaks = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string"),
    )
    assert [(r.doc_id, r.item_id, r.coverage, r.runs) for r in leaks.collect()] == [(1, 7, 1.0, 2)]


def test_repeated_windows_and_lines_are_counted(spark):
    run = _text(5, 10)
    texts = [None, " \n ", " ".join(run + ["x"] + run), "a b\n\na b\n c", " ".join(["to"] * 30), "# $x"]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality_rules.judge_documents(df).collect()}
    assert [rows[i].n_words for i in range(6)] == [0, 0, 21, 5, 30, 2]
    assert [rows[i].n_repeat_words for i in range(6)] == [0, 0, 20, 0, 30, 0]
    assert (rows[3].n_dup_lines, rows[5].n_symbols, rows[5].word_chars) == (1, 2, 3)
    assert not any(r.kept for r in rows.values())


def test_long_texts_without_common_words_are_rejected(spark):
    # Made-up words; the second language does without the common words but for a stray one.
    words, stray = _text(6, 60), _text(8, 80) + ["of"]
    prose = " ".join(f"the {a} of {b}" for a, b in zip(words[::2], words[1::2]))
    docs = [(1, prose, "en"), (2, " ".join(words), "en"), (3, " ".join(words[:45]), "en")]
    others = [(4, " ".join(_text(7, 80)), "xx"), (5, " ".join(stray), "xx")]

    def kept(docs: list) -> dict:
        judged = quality_rules.judge_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
        return {r.doc_id: r.kept for r in judged.collect()}

    assert kept(docs) == {1: True, 2: False, 3: True}
    assert kept(docs + others)[4]


def test_languages_are_told_apart(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = language_profiles.is_held_out(F.col("doc_id"))
    prototypes = language_profiles.learn_prototypes(docs.where(~held_out))
    right = language_profiles.predict_languages(docs.where(held_out), prototypes).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language_profiles.predict_languages(odd, prototypes).collect()} == {"und"}


def test_rules_come_before_reputation(spark):
    urls = ["http://A.example.org/es/1", "https://x.example.org/en/12?q", "http://bad.net/1", "nothing", None, "http://good.net/2"]
    pages = [(i, url) for i, url in enumerate(urls)] + [(100 + i, f"http://bad.net/{i}") for i in range(60)]
    pages += [(200 + i, f"http://good.net/{i}") for i in range(60)]
    outcomes = [(i, i < 200) for i, _ in pages if i >= 100]
    judged = url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(outcomes, "page_id long, is_bad boolean"),
        url_reputation.HOUSE_RULES,
    )
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in judged.where("page_id < 100").collect()}
    assert rows == {
        0: ("a.example.org", "example.org/es/", "block"), 1: ("x.example.org", "example.org/en/1", "block"),
        2: ("bad.net", None, "block"), 3: ("", None, "allow"), 4: ("", None, "allow"), 5: ("good.net", None, "allow"),
    }


def test_hosts_with_few_labels_are_judged_by_their_domain(spark):
    # Bad pages of 50 labelled ones on each of four hosts per domain; new hosts have two labels or none.
    bad_of = {"spam.com": 45, "farm.net": 40, "news.org": 2, "shop.com": 5, "blog.net": 3, "wiki.org": 1}
    pages, outcomes = [], []

    def add(host, bad, labelled, rows):
        for i in range(rows):
            if i < labelled:
                outcomes.append((len(pages), i < bad))
            pages.append((len(pages), f"https://{host}/{i}"))

    for domain, bad in bad_of.items():
        for n in range(4):
            add(f"h{n}.{domain}", bad, 50, 55)
        add(f"two.{domain}", 1, 2, 3)
        add(f"new.{domain}", 0, 0, 2)
    judged = url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, is_bad boolean"), []
    )
    verdicts = {(r.host, r.verdict) for r in judged.collect()}
    hosts = [f"{name}.{domain}" for domain in bad_of for name in ("h0", "h1", "h2", "h3", "two", "new")]
    assert verdicts == {(host, "block" if host.endswith(("spam.com", "farm.net")) else "allow") for host in hosts}


def test_main_text_leaves_page_furniture_out():
    # A made-up page with unclosed tags, a script that holds markup, and comments inside the article.
    page = (
        "<html><body><div class='top-menu'><a href=/>Home</a></div><script>var a='<p>no</p>'</script><div class=content><h1>A  &amp; B</h1>"
        "<p>First part of the text, with <b>bold</b> words.<p>Second part of it, which goes on.<div class=comments><p>I agree.</p></div></div>"
        "<footer>&copy; us</footer>"
    )
    model = html_text.trained_model()
    texts = html_text.main_texts([page, "", "<p"], *model)
    assert texts == ["A & B\nFirst part of the text, with bold words.\nSecond part of it, which goes on.", "", ""]
