"""Classifiers and the language model: held-out accuracy, plain recomputation and odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_unknown_language
from logloom.llm.language import fit_language, identify_language
from logloom.llm.language_model import score_documents
from logloom.llm.toxicity import fit_toxicity, score_toxicity

# Made up for the tests: invented words, insults among them, and three invented languages.
PLAIN = "river stone market paper window garden letter morning table music winter silver road bread".split()
RUDE = "idiot moron scumbag".split()
SOUNDS = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["eau", "oir", "que", "ion"]}


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxicity_is_learned_from_confirmed_texts_only(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        text = sentence(rng, PLAIN, 30)
        if toxic:
            text += " " + sentence(rng, RUDE, 3)
        rows.append((i, text, "clash"))
        if i // 6 % 2 == 0:
            labels.append((i, int(toxic)))
    odd = [(9_000, None, "x"), (9_001, "", "x"), (None, "idiot moron scumbag", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, toxicity string")
    model = fit_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"), F.col("doc_id") < 400)
    scores = {row.doc_id: row.toxicity for row in score_toxicity(docs, model).collect()}
    held_out = [i for i in range(400, 600)]
    assert sum((scores[i] >= 0.5) == (i % 6 == 0) for i in held_out) >= 195
    assert scores[9_000] == scores[9_001] < 0.5 and scores[None] > 0.5
    kept = score_toxicity(docs, model, below=0.5)
    assert kept.columns == docs.columns and kept.count() == sum(score < 0.5 for score in scores.values())


def test_length_makes_no_text_toxic(spark):
    # Made up for the test: clean texts hold a rude word now and then, toxic ones several different ones together.
    rng = random.Random(8)
    texts = [sentence(rng, PLAIN, 120) + " " + " ".join(rng.sample(RUDE, 3 if i % 6 == 0 else i % 6 == 1)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, F.col("doc_id") < 400)
    clean = [text for i, text in enumerate(texts) if i >= 400 and i % 6]
    toxic = [text for i, text in enumerate(texts) if i >= 400 and i % 6 == 0]
    assert (model.scores(clean) < 0.5).all() and (model.scores(toxic) >= 0.5).all()
    joined = [" ".join(rng.sample(clean, 60)) for _ in range(20)]
    assert (model.scores(joined) < 0.5).all()
    assert (model.scores([f"{text} {toxic[0]} {text}" for text in joined]) >= 0.5).all()


def test_toxicity_without_examples_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "idiot"), (2, None)], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert all(row.toxicity < 0.5 for row in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        language = list(SOUNDS)[i % 3]
        words = ["".join(rng.choice(SOUNDS[language]) for _ in range(3)) for _ in range(12)]
        rows.append((i, " ".join(words), language, "clash"))
    odd = [(900, None, "aa", ""), (901, " 12 !? ", "bb", ""), (902, "", None, ""), (None, "kalomi", "aa", ""), (903, "kalomi talo", None, "")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, score string")
    model = fit_language(docs, F.col("doc_id") % 2 == 0, per_language=30)
    found = {row.doc_id: row for row in identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(1, 300, 2))
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= row.score <= 1 for row in found.values())
    kept = identify_language(docs, model, least=0.3)
    assert kept.columns == docs.columns and kept.count() == 302
    nothing = fit_language(docs, F.lit(False))
    assert {row.lang_pred for row in identify_language(docs, nothing).collect()} == {"und"}


def test_texts_in_unlearned_languages_go(spark):
    rng = random.Random(9)
    text = lambda sounds, n: " ".join("".join(rng.choice(sounds) for _ in range(3)) for _ in range(n))
    rows = [(i, text(SOUNDS[language], 12 if i % 10 else 1), language) for i, language in enumerate(list(SOUNDS) * 60)]
    # Made up for the test: one more invented language, and sentences in other scripts.
    other = [text(["zyx", "wuv", "pog", "ked"], 12), "Сегодня очень хорошая погода, и мы пошли гулять в парк.", "今日は天気がとても良いので、友達と公園へ行きました。"]
    docs = spark.createDataFrame([*rows, *((1_000 + i, x, None) for i, x in enumerate(other))], "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in drop_unknown_language(spark, docs, "").collect()) == list(range(180))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    phrases = [sentence(rng, PLAIN, 4) for _ in range(12)]
    rows = [(i, "\n ".join(rng.choice(phrases) for _ in range(8)).title()) for i in range(400)]
    odd = [(500, None), (501, " \t"), (502, "Unheard words"), (None, "river stone"), (3, rows[3][1])]
    return spark.createDataFrame([*rows, *odd], "doc_id long, text string").repartition(3)


def test_language_model_counts_match_a_plain_count(corpus):
    learn = F.col("doc_id") % 5 != 1
    scored = score_documents(corpus, learn).collect()
    texts = corpus.collect()
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    counts = Counter()
    for row in texts:
        if row.doc_id is not None and row.doc_id % 5 != 1:
            counts.update(tokens(row.text))
    total, types = sum(counts.values()), len(counts)
    expected = Counter()
    for row in texts:
        own = tokens(row.text)
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (types + 1))) for token in own)
        expected[row.doc_id, len(own), sum(counts[token] > 0 for token in own), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == expected
    held_out = [row for row in scored if row.doc_id is not None and row.doc_id % 5 == 1 and row.doc_id < 400]
    assert all(row.score > row.base_score for row in held_out)
    assert all(np.isfinite(row.score) and row.score < 0 for row in scored)


def test_language_model_is_the_same_however_documents_are_dealt(corpus):
    learn = F.col("doc_id") % 5 != 1
    few, many = (sorted(row.score for row in score_documents(corpus.repartition(n), learn).collect()) for n in (2, 14))
    assert np.allclose(few, many)


def test_language_model_is_the_same_when_messages_pass_through_groups(corpus):
    learn = F.col("doc_id") % 5 != 1
    dealt = corpus.repartition(14)
    rows = lambda scored: sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in scored.collect())
    assert rows(score_documents(dealt, learn, fan_out=4)) == rows(score_documents(dealt, learn))


def test_language_model_scores_match_a_plain_mixture(corpus):
    rows = [(row.doc_id, [None, *(row.text or "").lower().split(), None]) for row in corpus.collect()]
    grams = lambda words: Counter(zip(words, words[1:]))
    alone = lambda words: Counter(words[1:])
    learned = [words for doc, words in rows if doc is not None and doc % 5 != 1]
    pairs, single = sum(map(grams, learned), Counter()), sum(map(alone, learned), Counter())
    total, types = sum(single.values()), len(single)

    def token(before, word, less_pairs, less):
        """The context's bucket and the estimates, without the counts to leave out."""
        context = single[before] - less[before]
        return context.bit_length(), np.array([(pairs[before, word] - less_pairs[before, word]) / max(context, 1), (single[word] - less[word]) / total, 1 / (types + 1)])

    deleted = [token(*pair, grams(words), alone(words)) for words in learned for pair in zip(words, words[1:])]
    bucket, each = np.array([b for b, _ in deleted]), np.stack([e for _, e in deleted])
    weights = np.full((65, 3), 1 / 3)
    for _ in range(100):
        shares = weights[bucket] * each
        shares /= shares.sum(axis=1, keepdims=True)
        prior = 10 * (shares.sum(axis=0) + 1) / (len(shares) + 3)
        weights = np.stack([(shares[bucket == b].sum(axis=0) + prior) / ((bucket == b).sum() + 10) for b in range(65)])
    expected = []
    for _, words in rows:
        found = [token(*pair, Counter(), Counter()) for pair in zip(words, words[1:])]
        expected.append(sum(math.log10(weights[b] @ e) for b, e in found))
    scores = [row.score for row in score_documents(corpus, F.col("doc_id") % 5 != 1).collect()]
    # The mixture is learned from rounded estimates.
    assert np.allclose(sorted(scores), sorted(expected), rtol=0.01)


def test_language_model_without_learned_rows(corpus):
    assert all(row.n_known == 0 and row.score == 0 for row in score_documents(corpus, F.lit(False)).collect())
    assert score_documents(corpus.limit(0), F.lit(True)).count() == 0
