"""Test character n-gram models against the Kneser-Ney formula, and language identification on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import documents, random_text, shared_dir, with_edge_case_rows
from tests.support import assert_same_rows
from tillhouse.llm import jobs, kneser_ney
from tillhouse.llm.kneser_ney import count_ngrams, fit_models, ngrams, probabilities
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.operators.frames import create_small_dataframe


@pytest.fixture(scope="module")
def corpus(spark):
    return jobs.read_corpus_table(spark, shared_dir())


@pytest.fixture(scope="module")
def without_german(corpus):
    return LanguageIdentifier.fit(corpus.filter("lang != 'de'"), false_rejections=0.01)


def fit_on_texts(spark, texts, max_ngrams):
    return fit_models(
        count_ngrams(documents(spark, enumerate(texts)), lit(0)), 1, max_ngrams
    )


def four_grams(text):
    padded = f"^^^{text} "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def test_probabilities_match_interpolation_formula(spark):
    rng = random.Random(0)
    texts = [random_text(rng, 40, "abcd") for _ in range(5)]
    unseen = random_text(rng, 30, "abcde")
    counts = {4: Counter(gram for text in texts for gram in four_grams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def reference_probability(gram):
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        lower_prob = reference_probability(gram[1:])
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == gram[:-1]
        ]
        return (
            (
                max(order_counts[gram] - discount, 0)
                + discount * len(context_counts) * lower_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_prob
        )

    actual = probabilities(
        fit_on_texts(spark, texts, 10**6),
        ngrams(pa.array([f"-- {unseen.upper()}!"]))[0],
    )
    assert actual[0] == pytest.approx(
        list(map(reference_probability, four_grams(unseen))), rel=1e-4
    )


def test_model_too_large_to_broadcast_keeps_all_ngrams_and_sums_to_one(spark):
    text = random_text(random.Random(1), 3000, "aaaabbcdef")
    model = kneser_ney._build_partial_model(
        fit_on_texts(spark, [text], max_ngrams=200).weights.toArrow()
    )
    distinct_counts = [
        len({gram[-order:] for gram in four_grams(text)}) for order in (1, 2, 3, 4)
    ]
    assert [len(level.hashes) for level in model.discounted] == distinct_counts and sum(
        distinct_counts
    ) > 200
    for gram in ngrams(pa.array(["aab zq"]))[0]:
        continuations = gram >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64)
        assert probabilities([model], continuations).sum() == pytest.approx(1, abs=1e-5)


def test_rare_labels_do_not_prune_ngrams_of_majority_language(spark):
    text = random_text(random.Random(2), 3000)
    labelled = [("large", text), *((f"rare{index}", "ab") for index in range(99))]
    identifier = LanguageIdentifier.fit(
        create_small_dataframe(spark, labelled, "lang string, text string")
    )
    assert len(identifier.models[0].discounted[-1].hashes) == len(set(four_grams(text)))


def test_broadcast_threshold_does_not_affect_results(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 5000, raising=False)
    # Three synthetic languages, plus a label with no text.
    rng = random.Random(3)
    alphabets = {"aa": "aabcdef", "bb": "abcdefff", "ko": "가나다라마바사아자차"}
    labelled = [
        (lang, random_text(rng, 40, alphabet))
        for lang, alphabet in alphabets.items()
        for _ in range(40)
    ]
    labelled = create_small_dataframe(
        spark, [*labelled, ("none", None)], "lang string, text string"
    )
    texts = [
        random_text(rng, 40, alphabet)
        for alphabet in [*alphabets.values(), "abxyz"]
        for _ in range(15)
    ]
    docs = documents(spark, with_edge_case_rows(texts)).selectExpr(
        "*", "'x' AS score", "1 AS row", "2 AS doc", "3 AS shard"
    )

    broadcast_based = LanguageIdentifier.fit(labelled)
    join_based = LanguageIdentifier.fit(labelled, max_ngrams=200)
    assert join_based.usual_bits == pytest.approx(
        broadcast_based.usual_bits
    ) and join_based.tolerance == pytest.approx(broadcast_based.tolerance)
    join_based.save(spark, str(tmp_path))
    expected = broadcast_based.identify(docs).sort("doc_id", "text").collect()
    for identifier in (join_based, LanguageIdentifier.load(spark, str(tmp_path))):
        assert isinstance(identifier.models, kneser_ney.ModelTable)
        actual = identifier.identify(docs).sort("doc_id", "text").collect()
        assert [row.asDict() for row in actual] == [
            pytest.approx(row.asDict()) for row in expected
        ]
    assert join_based.identify(docs.limit(0)).collect() == []


def test_held_out_documents_are_classified_correctly_and_accepted(spark, corpus):
    held_out = (
        jobs.document_languages(spark, shared_dir())
        .filter("held_out")
        .join(corpus, "doc_id")
        .toPandas()
    )
    assert 0.25 < len(held_out) / corpus.count() < 0.4
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and held_out.rejected.mean() < 0.02
    assert held_out.score.between(0.25, 1).all()


def test_unseen_language_is_rejected(corpus, without_german):
    predictions = without_german.identify(corpus)
    rejection_rates = dict(
        predictions.groupBy("lang").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates.pop("de") > 0.95 and max(rejection_rates.values()) < 0.02


def test_save_and_load_preserves_predictions_on_unlabelled_texts(
    spark, corpus, without_german, tmp_path
):
    model_dir = str(tmp_path)
    unlabelled = corpus.select("doc_id", "text")
    with pytest.raises(FileNotFoundError):
        LanguageIdentifier.load(spark, model_dir)
    for identifier in (LanguageIdentifier.fit(corpus.limit(0)), without_german):
        identifier.save(spark, model_dir)
        assert_same_rows(
            LanguageIdentifier.load(spark, model_dir).identify(unlabelled),
            identifier.identify(unlabelled),
        )


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    labelled = [
        ("aa", "ab ab ba"),
        ("bb", "ab ab ba"),
        ("ru", "да нет"),
        ("ru", None),
        (None, "zzz"),
        (None, None),
    ]
    identifier = LanguageIdentifier.fit(
        create_small_dataframe(spark, labelled * 2, "lang string, text string")
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "AB"),
        (5, "ДА " * 400_000),
        (5, "нет"),
    ]
    actual = identifier.identify(
        documents(spark, docs).selectExpr("*", "'x' AS score", "'y' AS symbols")
    )
    undetermined = [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    expected = [
        *undetermined,
        (None, "aa", 0.5, False),
        (5, "ru", 1.0, False),
        (5, "ru", 1.0, False),
    ]
    assert_same_rows(
        actual.select("doc_id", "lang_pred", F.round("score", 3), "rejected"), expected
    )


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = documents(spark, [(1, "words"), (2, "42")]).withColumn("lang", lit(None))
    actual = (
        LanguageIdentifier.fit(docs)
        .identify(docs)
        .select("doc_id", "lang_pred", "score", "rejected")
    )
    assert_same_rows(actual, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
