"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from functools import partial

import pytest

from tests.llm import corpus
from wickline.llm import queries
from wickline.llm.packets import Shards
from wickline.llm.repeats import deduplicate_substrings


def brute_force_repeats(texts, window):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(
            (kept_bytes, [match.span() for match in re.finditer(b"\1+", mask)])
        )
    return results


def collect_results(result_df):
    return [
        (row.kept, list(map(tuple, row.removed)))
        for row in corpus.collect_sorted_by_id(result_df)
    ]


@pytest.mark.parametrize(
    "window, group_limit", [(100, 2**14), (100, 3), (37, 50), (5, 50)]
)
def test_deduplication_matches_brute_force(spark, monkeypatch, window, group_limit):
    monkeypatch.setattr("wickline.llm.repeats.Shards", partial(Shards, fan_out=5))
    rng = random.Random(window)
    passage = corpus.generate_text(0, 200)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a" * 100,
        "b" * 101,
        "cd" * 51,
        "é" * 3000,
        "xyz" * 30_000,
    ]
    for seed in range(1, 150):
        start = rng.choice([0, rng.randrange(500)])
        shared = passage[start : start + rng.choice([60, 99, 100, 101, 300])]
        texts.append(
            f"{corpus.generate_text(seed, 30)}{seed}{shared}{seed}{corpus.generate_text(-seed, seed % 40)}"
        )
    texts += [corpus.generate_text(500, 40_000), texts[20], passage * 3]
    result_df = deduplicate_substrings(
        corpus.frame(spark, texts), window, 20_000, group_limit
    )
    assert collect_results(result_df) == brute_force_repeats(texts, window)


def test_windows_do_not_cross_documents_and_lowest_id_keeps_text(spark):
    text = corpus.generate_text(1, 60)[:150]
    texts = [text[:75], text[75:], text, text, text, text]
    ids = [1, 2, 9, None, 3, 3]
    rows = corpus.collect_sorted_by_id(
        deduplicate_substrings(corpus.frame(spark, texts, ids))
    )
    assert sorted((row.doc_id or 99, len(row.kept)) for row in rows) == [
        (1, 75),
        (2, 75),
        (3, 0),
        (3, 150),
        (9, 0),
        (99, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(corpus.frame(spark, [])).collect() == []


def test_repeat_removal_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    texts = corpus.load_sample_texts(tiny_dir)
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, spans) in zip(texts, brute_force_repeats(texts, 100))
    ]
    assert [
        row[1:]
        for row in corpus.collect_sorted_by_id(queries.repeat_removal(spark, tiny_dir))
    ] == expected
