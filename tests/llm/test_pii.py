"""Test PII detection against Python regexes and held-out examples. All PII is synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from wickline.llm import pii, queries
from wickline.llm.crf import SkipChainCrf, TokenGraph
from wickline.llm.pii_examples import inject_synthetic_entities


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
]
FRAGMENTS = [
    *" .-+@_()a1é😀\n",
    "255",
    "256",
    "007",
    ".1.2",
    "4111 1111 1111 1111",
    "b.example",
]


def find_regex_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return pii.train_pii_model(
        pii.generate_synthetic_examples(queries.read(spark, small_dir))
    )


def extract_entities(model, text):
    spans = model.spans(pa.array([text]))[0].as_py()
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


def test_query_matches_regexes_with_few_false_positives(spark, small_dir, tmp_path):
    rng = random.Random(0)
    sample = corpus.load_sample_texts(small_dir)
    texts = [
        *sample,
        *corpus.EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(2000)),
    ]
    result = queries.personal_data_scan(
        spark, corpus.folder(tmp_path, documents=corpus.table(texts))
    )
    rows = corpus.collect_sorted_by_id(result)
    for row, text in zip(rows, texts, strict=True):
        spans = find_regex_spans(text)
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind, *_ in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
    assert sum(bool(row.spans) for row in rows[: len(sample)] if not sum(row[1:5])) <= 2


def test_precision_and_recall_on_held_out_entities(model, tiny_dir):
    passages = [
        text[:200]
        for text in corpus.load_sample_texts(tiny_dir)
        if not extract_digits(text)
    ]
    examples = [
        inject_synthetic_entities(text, 10_000 + n) for n, text in enumerate(passages)
    ]
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    spans_by_example = model.spans(
        pa.array([example.text for example in examples])
    ).to_pylist()
    predicted = {
        (n, span["kind"], span["start"], span["end"])
        for n, spans in enumerate(spans_by_example)
        for span in spans
    }
    assert len(predicted & expected) > 0.9 * len(predicted)
    assert len(predicted & expected) > 0.85 * len(expected)


def test_distant_name_mentions_are_detected_only_with_context_cue(model):
    suffix = f"{corpus.generate_text(1, 5000)} then Okonda left and {corpus.generate_text(2, 50)} with Okonda's dog"
    assert extract_entities(model, f"we met near Okonda {suffix}") == []
    assert extract_entities(model, f"we met Dr. Okonda {suffix}") == [
        ("person", "Okonda"),
        ("person", "Okonda"),
        ("person", "Okonda's"),
    ]


@pytest.mark.parametrize("repeats", [20, 60, 2000])
def test_context_cue_propagates_to_all_mentions_within_document(model, repeats):
    mentions = (" then Okonda left", ". Okonda left", ", Okonda, too", " with Okonda.")
    text_without_cue = " ".join(
        corpus.generate_text(n, 12) + mentions[n % len(mentions)]
        for n in range(repeats)
    )
    for text in (
        f"we met Dr. Okonda and {text_without_cue}",
        f"{text_without_cue} and we met Dr. Okonda there",
    ):
        assert extract_entities(model, text) == [("person", "Okonda")] * (repeats + 1)
    assert (
        model.spans(pa.array(["we met Dr. Okonda there", text_without_cue]))[1].as_py()
        == []
    )


def test_evidence_propagates_to_end_of_long_chain():
    crf = SkipChainCrf(
        np.array([[0.0, 0.0], [0.0, 30.0]]), 6 * np.eye(2), np.zeros((2, 2))
    )
    positions = np.arange(60)
    empty = np.array([], int)
    graph = TokenGraph([(positions == 0).astype(int)], positions < 59, empty, empty)
    assert crf.marginals(graph)[1] == pytest.approx(
        (1 + np.tanh(3) ** positions) / 2, abs=0.001
    )


def test_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(
        *(rng.normal(0, 0.6, shape) for shape in ((7, 3), (3, 3), (3, 3)))
    )
    has_next = np.array([1, 1, 1, 1, 0, 1, 0], bool)
    exact = np.zeros((3, 7))
    for labels in map(np.array, itertools.product(range(3), repeat=7)):
        score = crf.weights[range(7), labels].sum() + crf.skip[labels[0], labels[4]]
        score += crf.chain[labels[:-1], labels[1:]][has_next[:-1]].sum()
        exact[labels, range(7)] += np.exp(score)
    graph = TokenGraph([np.arange(7)], has_next, np.array([0, 4]), np.array([0, 0]))
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=0.005)


def test_redaction_handles_edge_cases_and_very_long_texts(spark, model):
    long_text = "a" * 300_000 + " " + "1" * 300_000
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        f"{long_text} or é.ann@mail.example",
        "ask 10.0.0.1",
        "ask 10.0.0.1",
    ]
    documents = corpus.frame(spark, texts, [*range(len(texts) - 2), None, None])
    redacted = pii.redact_pii(documents, model)
    assert redacted.columns == documents.columns
    assert [row.text for row in corpus.collect_sorted_by_id(redacted)] == [
        *corpus.EDGE_CASE_TEXTS,
        f"{long_text} or é[REDACTED]",
        "ask [REDACTED]",
        "ask [REDACTED]",
    ]


@pytest.mark.parametrize("texts", [[], [None], ["x"]])
def test_query_handles_empty_or_minimal_training_data(spark, tmp_path, texts):
    result = queries.personal_data_scan(
        spark, corpus.folder(tmp_path, documents=corpus.table(texts))
    )
    assert [row.spans for row in result.collect()] == [""] * len(texts)
