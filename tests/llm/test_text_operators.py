"""Operators that work on one text at a time: languages, tokens, quality, personal data, pages."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from hourglass.llm import language, line_quality, main_text, surrogates, token_counts

DOCS = "doc_id long, text string, lang string, score string, entities string"
# Sentences made up for the test.
ENGLISH = "the cat sat on the mat and then it went with the dog to the house of the old man"
GERMAN = "der hund und die katze sind nicht mit dem alten mann in das haus gegangen weil es schneite"


def shuffled(sentence: str, seed: int) -> str:
    words = sentence.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_language_is_found_in_texts_not_learned_from(spark):
    rows = [(i, shuffled(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de", "x", None) for i in range(120)]
    docs = spark.createDataFrame([*rows, (None, None, "en", None, None), (200, "", None, "x", None)], DOCS)
    model = language.fit_languages(docs)
    new = spark.createDataFrame([(1, shuffled(ENGLISH, 999), None, "y", None), (2, shuffled(GERMAN, 999), None, None, None),
                                 (3, None, None, None, None), (4, "12 -- 34", None, None, None)], DOCS)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(new, model).collect()}
    assert (found[1][0], found[2][0]) == ("en", "de") and min(found[1][1], found[2][1]) > 0.5
    assert found[3] == found[4] == ("und", 0.0)


def test_language_without_rows_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    model = language.fit_languages(empty)
    assert language.identify_languages(empty, model).count() == 0
    assert model.predict("text") == ("und", 0.0)


def test_temperature_follows_how_often_the_scores_are_right():
    scores = np.tile([4.0, 0.0], (100, 1))
    labels = np.array([0] * 70 + [1] * 30)
    chance = language.softmax(scores[0] / language.fit_temperature(scores, labels))[0]
    assert chance == pytest.approx(0.7, abs=0.02)


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("alphabet", ["ab  \nthe", "▁ aet", "éàn漢字 𐍈x<s>\t", "inglyerthouan ,."])
def test_token_counts_equal_the_library_at_every_prefix(counter, alphabet):
    chance = random.Random(4)
    for _ in range(150):
        text = "".join(chance.choice(alphabet) for _ in range(chance.randrange(40)))
        counts = counter.prefix_counts(text)
        # The model puts one space in front of a text.
        assert [int(n) for n in counts[1:]] == [len(counter.model.encode(text[:i])) for i in range(1, len(text) + 1)]


def test_budget_is_answered_from_stored_counts(counter):
    text = shuffled(ENGLISH, 1) + " unbelievableness"
    counts = counter.prefix_counts(text)
    for limit in range(1, int(counts[-1]) + 2):
        assert counter.count_and_fit(text, limit) == (counts[-1], max(i for i, n in enumerate(counts, 1) if n <= limit))


def test_token_counts_of_odd_rows(spark, counter):
    docs = spark.createDataFrame([(1, None, None, None, None), (1, "", None, None, None), (None, "a" * 30_000, None, None, None)], DOCS)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = token_counts.token_counts(docs, model_file, limit=10, store_prefixes=True).collect()
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == [
        (0, 0, False), (0, 0, False), (30_000, len(counter.model.encode("a" * 30_000)), True)]


def test_marginals_equal_brute_force():
    scores, same = np.array([1.0, -2.0, 0.5, 0.1]), 0.7
    weights = {}
    for path in np.ndindex(2, 2, 2, 2):
        weights[path] = np.exp(sum(s * y for s, y in zip(scores, path)) + same * sum(a == b for a, b in zip(path, path[1:])))
    total = sum(weights.values())
    good, equal = line_quality.marginals(scores, same)
    assert good == pytest.approx([sum(w for p, w in weights.items() if p[i]) / total for i in range(4)])
    assert equal == pytest.approx(sum(w * sum(a == b for a, b in zip(p, p[1:])) for p, w in weights.items()) / total)


def test_quality_of_texts_not_learned_from(spark):
    bad = lambda i: shuffled(ENGLISH, i).upper().replace(" ", "!! ")
    rows = [(i, shuffled(ENGLISH, i) + "." if i % 2 else bad(i), None, None, None) for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(5, None), (None, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame([*rows, (500, None, None, None, None), (501, "", None, None, None)], DOCS)
    scores = {r.doc_id: r for r in line_quality.score_quality(docs, line_quality.fit_quality(docs, labels)).collect()}
    assert all(scores[i].predicted == i % 2 for i in range(80, 100))
    assert scores[500].score == scores[501].score and 0 <= scores[500].score <= 1
    assert {r.score for r in line_quality.score_quality(docs, line_quality.fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_surrogates_keep_format_distinctness_and_coreference(spark):
    # Names, numbers and the token are made up for the test.
    text = "Mrs Smith wrote to Mr John Miller (jm.07@mail.example.com, +1 (826) 555-4081 190.137.223.20). Mrs Smith paid with 4952 9359 0025 3052."
    docs = spark.createDataFrame([(1, text, None, None, "x"), (2, "Ask Mrs Smith on 2024-01-02.", None, None, None),
                                  (3, None, None, None, None), (4, "", None, None, None)], DOCS)
    found = {r.doc_id: r for r in surrogates.pseudonymize(docs, b"key").collect()}
    new = found[1].text
    assert not any(old in new for old in ("Smith", "Miller", "jm.07", "826", "555-4081", "190.137.223.20", "4952 9359"))
    assert [e.kind for e in found[1].entities] == ["person", "person", "email", "phone", "ip", "person", "card"]
    values = [new[e.start:e.end] for e in found[1].entities]
    assert values[0] == values[5] and values[0] in found[2].text and "2024-01-02" in found[2].text
    assert values[1].split()[0] in surrogates.GIVEN["latin", "male"]
    assert [len(x) for x in values[6].split()] == [4, 4, 4, 4]
    assert (found[3].text, found[3].n_replaced, found[4].text) == (None, 0, "")


def test_all_mentions_of_a_person_stay_one_person(spark):
    # Names made up for the test.
    text = "Mr John Miller came. Mr Miller sat. John Miller spoke to Dr. Weber, and Weber left Miller. Mr James Miller stayed."
    docs = spark.createDataFrame([(1, text, None, None, None)], DOCS)
    new = surrogates.pseudonymize(docs, b"key").first().text
    assert not any(name in new for name in ("John", "Miller", "Weber", "James"))
    words = new.replace(".", "").replace(",", "").split()
    john, miller, weber, james = words[1], words[2], words[12], words[18]
    assert words == f"Mr {john} {miller} came Mr {miller} sat {john} {miller} spoke to Dr {weber} and {weber} left {miller} Mr {james} {miller} stayed".split()
    assert len({john, miller, weber, james}) == 4


def test_permutation_is_one_to_one():
    assert len({tuple(surrogates.permuted([a, b, c], [10, 26, 10], b"k")) for a in range(10) for b in range(26) for c in range(10)}) == 2600


def test_name_clashes_are_told_apart():
    names = {surrogates.person_surrogate("Mr", "Miller", b"k", clash) for clash in range(40)}
    assert len(names) == 40


def test_main_text_leaves_out_everything_around_the_article(spark):
    html = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, many of them, all the time.</div>
      <div id=content><h1>Title &amp; more</h1><p><b>First,   second<br>third</p><p>Unclosed, paragraph <a href=x>link</a><ul><li>one<li>two</ul></div>
      <div class="comments"><p>Great, really great, post!</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(html) == "Title & more\n\nFirst, second third\n\nUnclosed, paragraph link\n\none\n\ntwo"
    pages = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (2, None, "", "x"), (None, "u", "<p", "x")],
                                  "page_id long, url string, html string, text string")
    rows = main_text.extract_main_text(pages).collect()
    assert len(rows) == 4 and sorted(r.n_chars for r in rows)[-1] == len(main_text.main_text(html)) and all(r.text is not None for r in rows)


def test_short_texts_beside_the_best_element_stay():
    long = [f"Paragraph {i}, with commas, " + "and many more words " * 10 + "end." for i in range(5)]
    body = "".join(f"<p>{p}</p>" for p in long)
    html = f"""<body><h1>Title</h1><div>Bare lead.<h2>Part</h2><p>Short lead.</p><div>{body}</div><h2>End</h2><p><a href=x>More posts</a></p>
      <ul><li>one</ul></div><div class=sidebar><p>Ad</p></div></body>"""
    assert main_text.main_text(html).split("\n\n") == ["Title", "Bare lead.", "Part", "Short lead.", *long, "End", "one"]


def test_deeply_nested_page():
    assert main_text.main_text("<div>" * 30_000 + "text") == "text"


def test_page_without_elements_around_its_text():
    assert main_text.main_text("<h1>Title</h1><p>One, two.</p>three") == "Title\n\nOne, two.\n\nthree"


LONG = "A long sentence, with commas, goes on about one thing. " * 5
PARAGRAPHS = f"<p>{LONG}</p>" * 3


@pytest.mark.parametrize("html, first, last", [
    (f'<nav>Menu</nav><div class="content has-sidebar"><h1>Title</h1>{PARAGRAPHS}</div><div class=sidebar>Side</div>', "Title", ""),
    (f'<div class="no-banner">{PARAGRAPHS}</div>', "", ""),
    (f'<form id=page><div class=menu>Home</div><div><h1>Title</h1>{PARAGRAPHS}</div><div class=footer>us</div></form>', "Title", ""),
    (f"<header>Site</header><main><h1>Title</h1><p>Short lead.</p><article>{PARAGRAPHS}</article></main>", "Title\n\nShort lead.", ""),
    (f"<article><header><h1>Title</h1></header>{PARAGRAPHS}</article>", "Title", ""),
    (f"<div><h2>Title</h2><p>Lead.</p><article>{PARAGRAPHS}</article></div><footer><p>us</p></footer>", "Title\n\nLead.", ""),
    (f"<div><div>{PARAGRAPHS}</div><div><p>Short end.</p></div></div><div class=comments>{PARAGRAPHS * 5}</div>", "", "Short end."),
    (f'<div class=ad>{LONG}</div><article><p>Short.</p></article>', "Short.", None),
])
def test_articles_keep_their_whole_text(html, first, last):
    """Pages made up for the test: marked wrappers, forms around the page, titles and leads beside the article."""
    middle = [LONG.strip()] * 3 if last is not None else []
    assert main_text.main_text(f"<body>{html}</body>") == "\n\n".join(filter(None, [first, *middle, last]))
