"""Test the language model against a dictionary-based modified Kneser-Ney reference."""

import math
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from wickline.llm import queries
from wickline.llm.language_model import train_language_model, with_scores
from wickline.llm.packets import Shards
from wickline.llm.words import word_hashes


def tokens(text):
    return [*corpus.lower_words(text), "end"]


def ngrams(text, order):
    padded = ["start"] * (order - 1) + tokens(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def train_reference_model(texts, order):
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[n] = [0, 0.5, 1, 1.5]
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = [
                k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            discounts[n] = [0, *estimate] if min(estimate) > 0 else discounts[n]
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
    context_masses = {
        context: (
            sum(context_counts),
            sum(discounts[len(context) + 1][min(count, 3)] for count in context_counts),
        )
        for context, context_counts in counts_by_context.items()
    }

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        if ngram[:-1] not in context_masses:
            return compute_probability(ngram[1:])
        (total, backoff_mass), count = (
            context_masses[ngram[:-1]],
            counts[len(ngram)][ngram],
        )
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + backoff_mass * compute_probability(ngram[1:])
        ) / total

    return lambda text: sum(
        math.log10(compute_probability(ngram)) for ngram in ngrams(text, order)
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(
        "wickline.llm.language_model.Shards", partial(Shards, fan_out=5)
    )
    training_texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.generate_text(n % 50, 150) for n in range(60)),
        "the " * 5000,
    ]
    texts = [
        *training_texts,
        corpus.generate_text(99, 50_000, vocabulary=4000),
        "never seen words",
    ]
    model = train_language_model(
        corpus.frame(spark, training_texts), order, shard_bytes=5000
    )
    rows = corpus.collect_sorted_by_id(with_scores(corpus.frame(spark, texts), model))
    expected = list(map(train_reference_model(training_texts, order), texts))
    assert [row.language.score for row in rows] == pytest.approx(expected)


def test_conditional_probabilities_sum_to_one(spark):
    texts = [corpus.generate_text(n, 200, vocabulary=60) for n in range(10)]
    model = train_language_model(corpus.frame(spark, texts, ids=[None, 1] * 5))
    known_ids = model.vocabulary.find(
        np.append(word_hashes(pa.array(texts))[0], np.uint64(0))
    )[0]
    next_ids = [0, *np.unique(known_ids)]
    for context in (known_ids[:2], known_ids[[7, 3]], [0, known_ids[0]], [0, 0]):
        ids = np.array([[*context, next_id] for next_id in next_ids]).ravel()
        probabilities = model.probabilities(ids, np.arange(0, len(ids) + 1, 3))
        assert probabilities[2::3].sum() == pytest.approx(1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(corpus.frame(spark, []))
    [row] = with_scores(corpus.frame(spark, ["two words"]), model).collect()
    assert row.language == (3, 0, 0, 0, 1)
    assert with_scores(corpus.frame(spark, []), model).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = corpus.load_sample_texts(small_dir)
    held_out_mask = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out_mask)
        if not is_held_out
        for token in tokens(text)
    )
    total = counts.total()
    rows = corpus.collect_sorted_by_id(queries.language_scores(spark, small_dir))
    for row, text, is_held_out in zip(rows, texts, held_out_mask, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert row[1:5] == (
            is_held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10(np.add(token_counts, 1) / (total + len(counts) + 1)).sum()
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
