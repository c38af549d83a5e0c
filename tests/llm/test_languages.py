"""Language spans on small made-up texts: mixed ones, other scripts, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from cardlake.llm import languages

ENGLISH = "the weather was fine and they walked along the river with their friends until the evening came"
GERMAN = "das wetter war schön und sie gingen mit ihren freunden am fluss entlang bis der abend kam"
RUSSIAN = "погода была хорошей и они гуляли вдоль реки с друзьями пока не наступил вечер"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")] * 3)]
    return languages.train(spark.createDataFrame([*rows, (99, ENGLISH, None), (98, None, "en")], "doc_id long, text string, lang string"))


def test_mixed_texts_get_spans(spark, model):
    texts = [ENGLISH, f"{ENGLISH}\n{GERMAN}. {RUSSIAN}", "", None, "12 + 34 = 46 !", "́", "ΑΒΓ", "x", (GERMAN + " ") * 3000, ENGLISH]
    docs = spark.createDataFrame([(k, t, "ru", 1) for k, t in enumerate(texts)], "doc_id long, text string, language string, share int")
    rows = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert [rows[k].language for k in (0, 2, 3, 4, 5, 8)] == ["en", "und", "und", "und", "und", "de"]
    assert rows[6].language in model.names and rows[7].language in ("en", "de")
    assert [(texts[1][s.start : s.end], s.lang) for s in rows[1].spans] == [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")]
    assert rows[3].spans == [] and rows[3].share == 0 and rows[8].share == 1 and len(rows[8].spans) == 1
    assert rows[0][1:] == rows[9][1:]


def test_nothing_to_learn_or_to_judge(spark, model):
    docs = spark.createDataFrame([(1, ENGLISH, None)], "doc_id long, text string, lang string")
    assert languages.identify(docs, languages.train(docs)).first().language == "und"
    assert languages.identify(docs.limit(0), model).count() == 0


def test_best_path_equals_trying_word_by_word():
    random = np.random.default_rng(3)
    texts = np.cumsum([0, 0, 5, 300, 1, 0, languages.PIECE, languages.PIECE + 1, 700])
    scores = random.normal(size=(4, texts[-1])) * 2
    found = languages.best_labels(scores, texts, 3.0)
    for a, b in zip(texts, texts[1:]):
        best, ways = np.zeros(4), [[] for _ in range(4)]
        for word in range(a, b):
            before = [max(range(4), key=lambda k, x=x: best[k] - 3.0 * (k != x)) if word > a else x for x in range(4)]
            ways = [ways[k] + [x] for x, k in enumerate(before)]
            best = np.array([best[k] - 3.0 * (k != x) + scores[x, word] for x, k in enumerate(before)])
        assert found[a:b].tolist() == ways[int(best.argmax())]
