"""The n-gram model against its formula, and the quality classifier on held-out rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.ngram_model import discounts, score_texts
from eventlens.llm.quality import score_quality
from tests.llm.corpus import documents, frame, lowered, with_odd_rows


@pytest.mark.parametrize("order", [2, 3])
def test_scores_follow_the_smoothing_formula(spark, order):
    rows = documents()
    grams_of = lambda text: list(zip(*(text[i:] for i in range(order))))
    texts = {i: [*["<s>"] * (order - 1), *re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), "</s>"] for i, text, *_ in rows}
    words = Counter(w for i, t in texts.items() if i % 3 for w in t[order - 1:])
    counts = {order: Counter(x for i, t in texts.items() if i % 3 for x in grams_of(t))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(x[1:] for x in counts[n + 1])
    off, after = {}, defaultdict(list)
    for n, grams in counts.items():
        seen = Counter(grams.values())
        off[n] = [0, *discounts(*(seen[i] for i in (1, 2, 3, 4)))]
        for gram, count in grams.items():
            after[gram[:-1]].append(count)

    def chance(*gram):
        if not gram:
            return 1 / (len(words) + 1)
        shorter, n = chance(*gram[1:]), len(gram)
        if gram[:-1] not in after:
            return shorter
        count, context = counts[n][gram], after[gram[:-1]]
        return (count - off[n][min(3, count)] + sum(off[n][min(3, x)] for x in context) * shorter) / sum(context)

    context = next(x[:-1] for x in counts[order] if x[0] == "ban")
    assert math.isclose(sum(chance(*context, w) for w in words) + chance(*context, "unknown"), 1)
    found = {r.id: r for r in score_texts(frame(spark, rows), F.col("doc_id") % 3 == 0, order=order).collect()}
    for i, text in texts.items():
        expected = sum(math.log10(chance(*x)) for x in grams_of(text))
        assert math.isclose(found[i].score, expected, rel_tol=1e-6)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(text) - order + 1, sum(words.values()))
    assert score_texts(frame(spark, []), F.lit(False)).count() == 0
    assert score_texts(frame(spark, with_odd_rows(rows)), F.col("doc_id") % 3 == 0).count() == len(rows) + 3


def test_longer_ngrams_fit_copies_better(spark):
    found = [score_texts(frame(spark), F.lit(False), order=n).agg(F.sum("score")).first()[0] for n in (1, 2, 3)]
    assert found == sorted(found)


def test_three_words_fit_a_key_in_large_vocabularies(spark):
    texts = spark.range(110).selectExpr(
        "id doc_id", "concat_ws(' ', transform(sequence(id * 20000, id * 20000 + 19999), x -> string(x))) text")
    assert score_texts(texts, F.lit(False), order=3).where("score < 0 and n_known = 20001").count() == 110


def test_quality_is_learned_from_text_alone(spark):
    rows = documents(400)
    # Every third text is made poor on purpose.
    poor = [(i, re.sub(r"\S+", lambda m: m[0].upper() + "!!", t) if t and i % 3 == 0 else t, *x) for i, t, *x in rows]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, t, *_ in poor if t and len(t) > 20],
                                   "doc_id long, quality int")
    scored = score_quality(frame(spark, with_odd_rows(poor)), labels, F.col("doc_id") % 5 == 0).collect()
    held = [(r.score >= 0.3) == (r.id % 3 > 0) for r in scored if r.held_out and r.id and len(poor[r.id][1] or "") > 20]
    assert np.mean(held) > 0.9 and len(scored) == len(poor) + 3
    assert all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score_quality(frame(spark, poor), labels.limit(0), F.lit(False)).collect()} == {0.5}
