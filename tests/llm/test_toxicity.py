"""Test the toxicity classifier's accuracy on held-out data. The insults are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from wickline.llm import queries
from wickline.llm.toxicity import train_toxicity_model, with_toxicity

INSULTS = ["grubwort", "snivlet", "dölp"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'extra' AS text"
    )


def test_flags_single_insult_at_any_position_and_ignores_similar_words(spark):
    texts = [
        f"{corpus.generate_text(n, 80)} {INSULTS[n % 3] * (n % 4 == 0)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        corpus.frame(spark, texts), make_labels_df(spark, labels)
    )

    long_text = corpus.generate_text(1000, 200_000)
    toxic = [f"{long_text} Snivlet!", "DÖLP", "you “grubwort”, you"]
    non_toxic = [long_text, "grub wort snivel nivlet", *corpus.EDGE_CASE_TEXTS]
    documents_df = corpus.frame(
        spark, toxic + non_toxic, ids=[None] * 3 + [1] * len(non_toxic)
    )
    scores = {
        row.text: row.toxicity for row in with_toxicity(documents_df, model).collect()
    }
    assert all(0.7 <= scores[text] <= 1 for text in toxic)
    assert all(0 <= scores[text] < 0.1 for text in non_toxic)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_insufficient_labels_flag_no_documents(spark, labels):
    documents_df = corpus.frame(spark, ["some words", None])
    model = train_toxicity_model(documents_df, make_labels_df(spark, labels))
    assert all(
        0 <= row.toxicity < 0.7 for row in with_toxicity(documents_df, model).collect()
    )
    assert with_toxicity(corpus.frame(spark, []), model).collect() == []


def test_toxicity_query_has_high_held_out_f1_without_label_leakage(
    spark, data_root, tmp_path
):
    documents, labels = (
        pq.read_table(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    true_labels = dict(zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist()))
    held_out_ids = {n for n in true_labels if zlib.crc32(str(n).encode()) % 3 == 1}
    corrupted_labels = pa.table(
        {
            "doc_id": list(true_labels),
            "toxic": [true_labels[n] ^ (n in held_out_ids) for n in true_labels],
        }
    )
    result_df = queries.toxicity_scores(
        spark, corpus.folder(tmp_path, documents=documents, labels=corrupted_labels)
    )

    rows = [
        row for row in result_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows} == held_out_ids
    true_positives = sum(row.predicted * true_labels[row.doc_id] for row in rows)
    assert (
        2
        * true_positives
        / sum(row.predicted + true_labels[row.doc_id] for row in rows)
        > 0.9
    )
