"""Classifiers and likelihoods by held-out accuracy on made-up text, and page text by hand-made pages."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import html_text, language, pseudo_likelihood, toxicity
from cohortlens.llm.samples import by_label
from tests.llm.conftest import ODD

#: Syllables of two invented languages, and invented insults.
SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["schu", "lent", "grob", "wen", "ig"]}
INSULTS = ["zorgblat", "frumpnik", "vexxor"]


def sentence(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randrange(1, 4))) for _ in range(n))


def test_toxic_text_is_told_from_ordinary_text(spark, documents):
    rnd, rows, labels = random.Random(0), [], []
    for i in range(600):
        words, toxic = sentence(rnd, rnd.choice(["aa", "bb"]), rnd.randrange(20, 80)).split(), i % 3 == 0
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(INSULTS) + rnd.choice(["", "!", "s"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(labels + [(None, 1), (5000, 1), (7, None)], "doc_id long, toxic int")
    docs = documents(*rows, clashes=True)
    model = toxicity.fit(docs, table.where("doc_id < 400 or doc_id is null or toxic is null"))
    scored = toxicity.with_evidence(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.toxic_score >= 0.5) == (r.doc_id % 3 == 0) for r in scored) >= 0.97 * len(scored)
    odd = toxicity.with_evidence(documents(*ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.toxic_score <= 1 for r in odd)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_toxicity_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(documents((1, "x")), none)
    assert toxicity.with_evidence(documents((1, "x")), model).first().toxic_score < 0.01


def test_both_classes_sum_to_one():
    counts = {g: (n, m) for w, n, m in [("abc", 3, 1), ("abd", 1, 4), ("b", 2, 0)] for g in toxicity.grams_of(w)}
    shared = toxicity.SharedBackoff(iter(counts))
    assert math.isclose(sum(shared.probability("b" + c) for c in "abcd$"), 1, rel_tol=1e-6)


def test_language_of_held_out_text(spark, documents):
    rnd = random.Random(1)
    rows = [(i, sentence(rnd, lang, rnd.randrange(3, 900)), lang) for i in range(300) for lang in [rnd.choice(["aa", "bb"])]]
    docs = documents(*rows).drop("lang").withColumnRenamed("source", "lang")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    got = language.with_language(docs.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    odd = language.with_language(documents(*ODD, (10, "12 !?"), clashes=True), model).collect()
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3, 9, 10)} == {"und"} and all(0 <= r.lang_score <= 1 for r in odd)
    nothing = language.fit(docs.limit(0))
    assert language.with_language(documents((1, "ka")), nothing).first().lang_pred == "und"


def test_language_of_few_texts_in_many_rows(spark):
    english = [f"the cat {i} sat with the other on the mat and the dog saw this" for i in range(50)]
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "der Hund und die Katze sind nicht hier")
        .otherwise(F.array(*map(F.lit, english))[(F.col("id") % 50).cast("int")]).alias("text"),
        F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"))
    sizes = {r.lang: r["count"] for r in by_label(rows, "lang", "doc_id", 400).groupBy("lang").count().collect()}
    assert all(300 < n < 500 for n in sizes.values()) and len(sizes) == 2
    model = language.fit(rows)
    assert model.decide(["the dog sat on this mat", "die Katze und der Hund"])[0] == ["en", "de"]


def test_word_order_raises_the_likelihood(spark, documents):
    rnd = random.Random(2)
    cycle = ["red", "green", "blue", "black", "white", "grey"]
    ordered = [(i, " ".join(cycle[(i + k) % 6] for k in range(200))) for i in range(200)]
    shuffled = [(1000 + i, " ".join(rnd.choices(cycle, k=200))) for i in range(20)]
    got = pseudo_likelihood.with_pseudo_likelihood(documents(*ordered, *shuffled, *ODD[:3], clashes=True)).collect()
    means = {r.doc_id: r.mean_log_likelihood for r in got}
    assert max(means[1000 + i] for i in range(20)) < min(means[i] for i in range(10, 200)) - 0.5
    assert {r.log_likelihood for r in got if r.n_words == 0} == {0.0}
    assert pseudo_likelihood.with_pseudo_likelihood(documents((1, "x")).limit(0)).count() == 0


def test_rare_words_are_told_from_their_surroundings(spark, documents):
    rnd = random.Random(3)
    names = {side: [f"{side}{i}" for i in range(400)] for side in ("north", "south")}
    def text(side, of):
        return " ".join(f"{side} {rnd.choice(names[of])} {side}" for _ in range(100))
    usual = [(i, text(side, side)) for i in range(400) for side in [rnd.choice(["north", "south"])]]
    odd = [(1000 + i, text("north", "south")) for i in range(5)]
    got = pseudo_likelihood.with_pseudo_likelihood(documents(*usual, *odd)).collect()
    means = {r.doc_id: r.mean_log_likelihood for r in got}
    assert max(means[1000 + i] for i in range(5)) < min(means[i] for i in range(400)) - 0.1


def test_probabilities_of_all_words_sum_to_one(spark, documents):
    rows = documents(*((i, " ".join(f"w{k}" for k in range(0, 700, i + 1))) for i in range(9))).selectExpr("doc_id", "cast(text as binary)")
    chunks, vocabulary = pseudo_likelihood.ranked_words(rows)
    assert vocabulary.sizes.sum() == 700
    network = pseudo_likelihood.train(chunks, vocabulary)
    windows = np.tile([[3, 1, 4, 1]], (700, 1))
    assert math.isclose(np.exp(network.log_probabilities(windows, np.arange(700))).sum(), 1, rel_tol=1e-4)


def test_scores_stand_beside_the_other_columns(spark, documents):
    docs = documents(*ODD, clashes=True).withColumn("N_words", F.lit("old"))
    got = pseudo_likelihood.with_pseudo_likelihood(docs)
    kept = [c for c in docs.columns if c not in ("text", "N_words")]
    assert got.columns == [*kept, "n_words", "log_likelihood", "mean_log_likelihood"]
    expected = sorted((r[0] or 0, len((r[1] or "").split())) for r in ODD)
    assert sorted((r.doc_id or 0, r.n_words) for r in got.collect()) == expected
    only_text = pseudo_likelihood.with_pseudo_likelihood(docs.select("text"))
    assert sorted(r.n_words for r in only_text.collect()) == sorted(n for _, n in expected)


def test_positions_follow_the_order(spark):
    rows = spark.range(5000).selectExpr("id % 7 as a", "id as b").repartition(5)
    got = pseudo_likelihood.in_order(rows, ["a", "b"]).collect()
    assert [r.position for r in sorted(got, key=lambda r: (r.a, r.b))] == list(range(5000))


def test_every_word_is_masked_in_one_round():
    rounds = [pseudo_likelihood.masked_words(7, 1000, turn, 3) for turn in range(3)]
    assert sorted(np.concatenate(rounds)) == list(range(1000)) and min(map(len, rounds)) > 250


ARTICLE = "<h1>A &amp; B</h1><p>First  <b>bold</b>\nline of the story, long enough.<p>Short.<p>Last<br>words of it, with more text."
STORY = "A & B First bold line of the story, long enough. Short. Last words of it, with more text."


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>(c) us</footer>",
    f"<body><header>Site name</header><aside><p>{'Read this too. ' * 9}</aside><main>{ARTICLE}<div class='share-bar'>Share it</div></main>",
    f"<body><div class=cookie-notice>{'We use cookies. ' * 9}</div><article><header>{ARTICLE}</header><form>Name <input></form>"
    "<section id=comments><p>I liked it a lot, truly</section></article><script>var t='</p>';</script>",
    f"<body><ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul><div id=story>{ARTICLE}</div>",
])
def test_article_text(page):
    assert html_text.main_text(page) == STORY


@pytest.mark.parametrize("page", [
    f"<body><div class='content-sidebar-wrap'><article>{ARTICLE}</article><div class=sidebar>{'Read this too. ' * 9}</div></div>",
    f"<body class=comment-page><div class='layout no-sidebar'><div id=story>{ARTICLE}</div></div><div class=ad>Buy it</div>",
    f"<body><main><div class='has-comments'>{ARTICLE}</div><div class=share>Share it</div></main>",
    f"<body><article>{ARTICLE.replace('<h1>', '<h1 id=related-work>')}</article><div class=related><article>Other story</article></div>",
])
def test_names_of_layouts_and_headings_drop_no_article(page):
    assert html_text.main_text(page) == STORY


PROSE = "Words of the story that go on and on, to the end of a paragraph of some length and more."


@pytest.mark.parametrize("page, text", [
    (f"<main><h1>Headline</h1><article><p>{PROSE}</article><article>Short one.</article></main>", f"Headline {PROSE} Short one."),
    (f"<article><p>{PROSE * 3}<section id=related-work><p>{PROSE}</section><div class='search-results-analysis'>{PROSE}</div>"
     f"<div class=related-posts>{PROSE}</div></article>", f"{PROSE * 3} {PROSE} {PROSE}"),
    (f"<article><p>{PROSE}<p class=ad>Buy it<p>Closing words<ul><li class=ad>Ad<li>One<ol><li>Two</ol><li>Three</ul></article>",
     f"{PROSE} Closing words One Two Three"),
    (f"<body><form id=aspnetForm><div id=story><p>{PROSE}<p>Closing words</div><form>Name <input></form></form>",
     f"{PROSE} Closing words"),
    (f"<article><table><tr><td class=ad>Ad<td><p>{PROSE}<tr><td>Cell</table></article>", f"{PROSE} Cell"),
])
def test_pieces_of_articles_that_are_easily_lost(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("tag", ["<p>", "<div>", "<b>", "<li>"])
def test_long_pages_with_open_tags_take_seconds(tag):
    begun = time.monotonic()
    assert len(html_text.main_text("<article>" + f"{tag}some words </u>" * 100_000).split()) == 200_000
    assert time.monotonic() - begun < 30


def test_long_comments_are_no_article():
    story, comments = "The story goes on and on. " * 9, "<p>" + "I liked it a lot, truly. " * 90
    page = f"<body><div id=story><p>{story}</p></div><div class=comments>{comments}</div>"
    assert html_text.main_text(page) == story.strip()


@pytest.mark.parametrize("piece", ["<div>{}</div>", "<div class=text><p>{}</p></div>", "<section id=s{n}><p>{}</p></section>"])
@pytest.mark.parametrize("sizes", [[20, 1, 30, 2, 25], [1, 60, 1, 2]])
def test_short_pieces_of_an_unmarked_article_are_kept(piece, sizes):
    texts = [" ".join([f"Words of piece {n}."] * size) for n, size in enumerate(sizes)]
    menu = "<div id=top><ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul></div>"
    page = f"<body>{menu}<div id=story>{''.join(piece.format(t, n=n) for n, t in enumerate(texts))}</div><div id=end>Our address</div>"
    assert html_text.main_text(page) == " ".join(texts)


def test_pages_that_are_no_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain &lt;text&gt;"), (4, "<p"), (5, "<article></article>"), (6, "<p>a</b></p></div><p>b")]
    got = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert {r.page_id: r.main_text for r in got.collect()} == {1: "", 2: "", 3: "plain <text>", 4: "<p", 5: "", 6: "a b"}
