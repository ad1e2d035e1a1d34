"""Languages of whole and of mixed texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from txnlens.llm import languages

#: Common words of each language.
WORDS = {
    "en": "the house and water with great thing where shall time people through light would know".split(),
    "de": "und das haus wasser mit groß nicht werden zeit durch licht über schön möchte leute".split(),
    "fr": "le maison eau avec très grande chose où temps gens lumière être voudrais connaître qu".split(),
    "el": "και το σπίτι νερό με μεγάλο πράγμα όπου χρόνος άνθρωποι φως".split(),
}


def _text(draw, lang, n):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def _model(spark):
    draw = random.Random(1)
    rows = [(_text(draw, lang, 40), lang) for lang in WORDS for _ in range(30)] + [(None, "en"), ("text", None)]
    return languages.fit_languages(spark.createDataFrame(rows, "text string, lang string").repartition(3))


def test_held_out_texts_and_spans(spark, odd_docs, no_docs):
    model, draw = _model(spark), random.Random(2)
    texts = [(i, _text(draw, lang, 12), lang) for i, lang in enumerate([*WORDS] * 20)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in languages.identify_languages(docs, model).collect()}
    assert all(found[i]["lang"] == lang and found[i]["score"] > 0.5 for i, _, lang in texts)

    english, german, greek = _text(draw, "en", 15), _text(draw, "de", 15), _text(draw, "el", 5)
    mixed = f"{english}. {german}! {greek}"
    row = languages.identify_languages(spark.createDataFrame([(1, mixed)], "doc_id bigint, text string"), model).first()
    assert [s["lang"] for s in row["spans"]] == ["en", "de", "el"]
    assert [mixed[s["start"]:s["end"]] for s in row["spans"]] == [english, german, greek]

    by_id = {(r["doc_id"], r["lang"]) for r in languages.identify_languages(odd_docs, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "en")} <= by_id
    assert languages.identify_languages(no_docs, model).collect() == []
    nothing = languages.fit_languages(no_docs)
    assert {(r["lang"], r["score"]) for r in languages.identify_languages(odd_docs, nothing).collect()} == {("und", 0.0)}


def test_best_path_beats_every_other_labelling():
    draw = np.random.default_rng(3)
    counts = np.array([5, 0, 1, 7, 3])
    scores = draw.normal(size=(counts.sum(), 3)).astype(np.float32)
    label = languages.best_path(scores, counts, penalty=1.5)

    def worth(own, path):
        return own[np.arange(len(own)), list(path)].sum() - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for end, n in zip(np.cumsum(counts), counts):
        own = scores[end - n:end]
        best = max(worth(own, path) for path in itertools.product(range(3), repeat=int(n)))
        assert worth(own, label[end - n:end].tolist()) >= best - 1e-5
