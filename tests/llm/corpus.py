"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """block bucket component count home ids key kept language length part pii rank row score
secrets shard size start taken task tile times toxicity weight held_out rejected_by""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no break spaces 　 here",
    "Ärger ärger İstanbul 😀😀 日本語のテキスト",
    "﻿nul\x00inside\r\nand a return\r\n",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return [word.encode().lower() for word in words(text)]


def generate_text(seed, num_words, vocabulary=2000):
    """Generate text from syllable-based words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "an be ci do en fa ge hi in jo ka le mi no or pu re si ta un".split()
    word_ids = (int(vocabulary ** rng.random()) + 20 for _ in range(num_words))
    return " ".join(
        "".join(syllables[n // 20**i % 20] for i in range(3) if n >= 20**i)
        for n in word_ids
    )


def table(texts, ids=None, sources=None):
    columns = {
        "doc_id": list(range(len(texts)) if ids is None else ids),
        "text": texts,
        "lang": [None] * len(texts),
        "source": sources or ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(columns, SCHEMA)


def frame(spark, texts, ids=None, sources=None):
    """Build a multi-partition documents DataFrame with extra columns that have conflicting names."""
    documents = table(texts, ids, sources)
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            name, pa.array(["extra"] * len(documents), pa.string())
        )
    return spark.createDataFrame(documents).repartition(3)


def folder(path, **tables):
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


def load_sample_texts(data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return documents["text"].to_pylist()


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
