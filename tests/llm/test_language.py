"""Forward-backward against all label sequences, and held-out accuracy on made-up languages and mixed texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from rebuy.llm import language

FIELDS = "doc_id long, lang string, text string, score string"


@pytest.mark.parametrize("stretch", [1, 2, 3, 512])
def test_chances_equal_the_sum_over_all_sequences(monkeypatch, stretch):
    monkeypatch.setattr(language, "STRETCH", stretch)
    rng = np.random.default_rng(1)
    scores, moves, bounds = rng.normal(size=(12, 3)) * 2, rng.normal(size=(3, 3)), np.array([0, 1, 4, 12])
    chance, moved = np.zeros((12, 3)), np.zeros((3, 3))
    for a, b in itertools.pairwise(bounds):
        weight = {s: np.exp(sum(scores[a + i, x] for i, x in enumerate(s)) + sum(moves[p] for p in itertools.pairwise(s)))
                  for s in itertools.product(range(3), repeat=b - a)}
        total = sum(weight.values())
        for s, w in weight.items():
            chance[range(a, b), s] += w / total
            for p in itertools.pairwise(s):
                moved[p] += w / total
    found = language.chances(scores, bounds, moves)
    assert np.allclose(found[0], chance) and np.allclose(found[1], moved)


def test_languages_of_documents_and_of_mixed_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schl", "ung", "er"], "cc": ["é", "eau", "ti"]}
    speak = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = [(i, lang, speak(lang, rng.randint(3, 40)), "x") for i in range(240) for lang in [("aa", "bb", "cc")[i % 3]]]
    odd = [(900, "aa", None, "x"), (901, None, "", "x"), (902, "bb", "12 ... 34 €", "x"), (903, None, speak("cc", 9), "x"), (904, None, speak("bb", 400_000), "x"),
           (903, None, speak("aa", 9), "x"), (None, None, speak("aa", 9), "x")]
    found = language.language_report(spark.createDataFrame(rows + odd, FIELDS)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    truth = {r[0]: r[1] for r in rows}
    held = [r for r in found if r["doc_id"] in truth and r["held_out"]]
    assert len(held) > 20 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (900, 901, 902)} == {"und"}
    assert [(r["lang_pred"], r["n_words"]) for r in found if r["doc_id"] == 904] == [("bb", 400_000)]
    model = language.fit_languages(spark.createDataFrame(rows, FIELDS))
    mixed = spark.createDataFrame([(1, None, f"{speak('aa', 12)} {speak('bb', 15)}", "x")], FIELDS)
    runs = language.label_languages(mixed, model).first()["runs"]
    assert [r["lang"] for r in runs] == ["aa", "bb"] and abs(runs[0]["last"] - 11) <= 1


def test_without_labels_everything_is_unknown(spark):
    rows = spark.createDataFrame([(1, None, "some words", "x")], FIELDS)
    assert [tuple(r)[2:4] for r in language.language_report(rows).collect()] == [("und", 0.0)]
    assert language.language_report(rows.limit(0)).count() == 0
