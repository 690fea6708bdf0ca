"""Test quality metrics against a Python reference, plus cascade ordering and short-circuiting."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from wickline.llm import quality, queries
from wickline.llm.quality import Rule, fit_cascade, order_rules, with_rejection_reason


def measures(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - 7):
        starts_by_ngram[tuple(words[start : start + 8])].append(start)
    repeated_positions = {
        offset + i
        for starts in starts_by_ngram.values()
        if starts[1:]
        for offset in starts
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_query_matches_reference_metrics_and_agrees_with_labels(
    spark, small_dir, tmp_path
):
    nine_words = "1 2 3 4 5 6 7 8 9"
    texts = [
        *corpus.load_sample_texts(small_dir),
        *corpus.EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\r\nx\n \n",
    ]
    texts += [
        f"{nine_words} {corpus.generate_text(1, num_words)} {nine_words}"
        for num_words in (41, 42)
    ]
    texts += [corpus.generate_text(2, 60_000) * 2]
    result = queries.quality_verdicts(
        spark, corpus.folder(tmp_path, documents=corpus.table(texts))
    )
    rows = corpus.collect_sorted_by_id(result)
    assert [row[1:7] for row in rows] == list(map(measures, texts))
    assert not any(row.kept for row in rows if row.base_failed)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )

    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    label_matches = [
        row.kept == is_good for row, is_good in labelled_rows if not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_each_rule_rejects_matching_low_quality_text(spark):
    valid_text = corpus.generate_text(1, 200)
    text_by_reason = {
        "too_short": None,
        "repeated_passages": f"{valid_text} {valid_text}",
        "symbols": valid_text.replace(" ", "# "),
        "repeated_lines": valid_text
        + "".join(f"\n{line}" for line in ["more", "less"] * 4),
        "few_letters": valid_text + "".join(f" {n}" for n in range(1000, 1100)),
        "word_length": valid_text.replace(" ", "abcdefghijk "),
        "stutter": " ".join(f"{word} {word}" for word in valid_text.split()),
        None: valid_text,
    }
    documents = corpus.frame(spark, list(text_by_reason.values()))
    rows = corpus.collect_sorted_by_id(
        with_rejection_reason(documents, fit_cascade(documents))
    )
    assert [row.rejected_by for row in rows] == list(text_by_reason)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("costly", "echo", "cheap", "rare")]
    rejection_flags = (
        [(1, 1, 1, 0)] * 4 + [(1, 0, 0, 0)] * 4 + [(0, 0, 0, 1), (0, 0, 0, 0)]
    )
    steps = order_rules(rules, [100, 2, 1, 5], rejection_flags).steps
    assert [step.rule.name for step in steps] == ["cheap", "rare", "costly", "echo"]
    assert [step.rejected_share for step in steps] == pytest.approx(
        [0.4, 1 / 6, 0.8, 0]
    )


def test_cascade_runs_cheaper_equivalent_rule_first_and_short_circuits(spark):
    documents = corpus.frame(spark, [corpus.generate_text(n, 3000) for n in range(40)])
    slow_rule = Rule(
        "slow", lambda text: quality.repeated_word_count(F.split(text, "")) >= 0
    )
    cascade = fit_cascade(documents, [slow_rule, Rule("fast", lambda text: text != "")])
    assert [step.rule.name for step in cascade.steps] == ["fast", "slow"]

    failing_step = quality.CascadeStep(
        Rule("failing", lambda text: F.raise_error(text).isNull()), 1, 0
    )
    result = with_rejection_reason(
        documents, quality.Cascade((cascade.steps[0], failing_step))
    )
    assert {row.rejected_by for row in result.collect()} == {"fast"}


@pytest.mark.parametrize("ids", [[], [None, 3, 3]])
def test_query_evaluates_every_row_regardless_of_id(spark, tmp_path, ids):
    data_dir = corpus.folder(
        tmp_path, documents=corpus.table([corpus.generate_text(1, 50)] * len(ids), ids)
    )
    assert [
        row.kept for row in queries.quality_verdicts(spark, data_dir).collect()
    ] == [True] * len(ids)
