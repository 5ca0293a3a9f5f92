"""Quality and language models on made-up texts, measured on texts they were not fitted on."""

from __future__ import annotations

import random

import numpy as np
import pytest
from odd_texts import documents

from roadlens.llm import language_id, quality_model

SYLLABLES = {"aa": ["lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ein", "ür"]}


def text(draw, language, junk=False):
    words = ["".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(draw.randint(40, 400))]
    return " ".join(w.upper() + "$$!" if junk else w for w in words)


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(2)
    made = [(i, text(draw, lang, i % 3 == 0), lang, int(i % 3 > 0)) for i in range(300) for lang in [draw.choice(["aa", "bb"])]]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, quality int")


def test_quality(spark, rows):
    model = quality_model.fit(rows.select("doc_id", "text"), rows.where("doc_id < 200").select("doc_id", "quality"))
    scored = quality_model.score(rows.where("doc_id >= 200"), model).collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)
    odd = documents(spark)
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())
    assert quality_model.well_scored(odd, model, least=0.0).count() == odd.count()
    assert quality_model.fit(odd, rows.limit(0).select("doc_id", "quality")) is None


def test_language(spark, rows):
    model = language_id.fit(rows.where("doc_id < 200"))
    found = language_id.predict(rows.where("doc_id >= 200"), model).join(rows, "doc_id").collect()
    assert sum(r.language == r.lang for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ungein"), (4, "ungein")], "doc_id long, text string")
    assert [r.language for r in language_id.predict(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "bb", "bb"]
    assert {r.language for r in language_id.predict(odd, language_id.fit(rows.limit(0))).collect()} == {"und"}


def test_passage_features_do_not_depend_on_what_stands_before():
    texts = [b"short", b"", b"x", b"abcdabcdabcd", b"four", b"no", b"the last one"]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    together = quality_model.passage_features(np.frombuffer(b"".join(texts), np.uint8), starts)
    alone = [quality_model.passage_features(np.frombuffer(t, np.uint8), np.zeros(1, np.int64)) for t in texts]
    assert np.array_equal(together, np.concatenate(alone))
