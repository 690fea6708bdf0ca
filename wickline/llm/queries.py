"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Each query
returns a compact report on all rows, with digests replacing the operator's output texts and IDs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import (
    jaccard,
    language_model,
    mixing,
    packing,
    pii,
    quality,
    repeats,
    search,
    secrets,
    toxicity,
)
from wickline.llm.frames import let, text_or_empty, split_words
from wickline.llm.spans import format_spans

TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_randomness_model(documents: DataFrame) -> secrets.RandomnessModel:
    """Train a model to distinguish random strings from the words in these documents."""
    return secrets.train_randomness_model(secrets.generate_labelled_samples(documents))


def build_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out the labels for one third of the document IDs."""
    return toxicity.train_toxicity_model(documents, labels.where(~_in_fold(1, of=3)))


def build_source_mixture(documents: DataFrame) -> mixing.Mixture:
    """Plan a mixture of 1.5 times the corpus word count, with at most two epochs per document.

    Source weights cycle through 3, 1, 2.
    """

    def get_weight(_: Column, rank: Column) -> Column:
        return F.lit([3, 1, 2])[(rank % 3).cast("int")]

    return mixing.plan_mixture(documents, get_weight, total_share=1.5, max_epochs=2)


def build_packed_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack chunks into 1024-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return packing.pack_documents(documents, tokenizer_path.read_text(encoding="utf-8"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest of its pattern matches."""
    documents = read(spark, data_dir)
    secrets_df = secrets.with_secrets(documents, build_randomness_model(documents))
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != secrets.MODEL_KIND)
    return _build_span_report(
        secrets_df, F.col("secrets"), pattern_spans, secrets.PATTERN_KINDS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's checksum and position in the packed training sequences."""
    return build_packed_chunks(read(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    documents = read(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = language_model.train_language_model(documents.where("NOT held_out"))
    return language_model.with_scores(documents, model).select(
        "doc_id",
        "held_out",
        "language.n_tokens",
        "language.n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("language.unigram_score").alias("base_score"),
        "language.score",
        "language.perplexity",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report removal counts and a digest of retained bytes."""
    return repeats.deduplicate_substrings(read(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of its pattern matches."""
    documents = read(spark, data_dir)
    pii_df = pii.with_pii(
        documents, pii.train_pii_model(pii.generate_synthetic_examples(documents))
    )
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])
    return _build_span_report(pii_df, F.col("pii"), pattern_spans, pii.PATTERN_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, including repeats."""
    plan_df = build_source_mixture(read(spark, data_dir)).documents
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by quantised inner product for each ID divisible by 20."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return search.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and links (Jaccard 0.8, five-word shingles)."""
    return jaccard.near_duplicate_links(read(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document quality metrics, with flags for failing a base rule and passing all."""
    documents = read(spark, data_dir)
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": quality.word_char_count(words),
            "n_symbols": quality.symbol_count(text),
            "n_dup_lines": quality.duplicate_count(quality.non_blank_lines(text)),
            "n_repeat_words": quality.repeated_word_count(words),
        }
        return F.array(
            F.struct(*(col.cast("long").alias(name) for name, col in counts.items()))
        )

    # The base rules are evaluated from the metrics, so the cascade only needs the style rules.
    cascade = quality.fit_cascade(documents, quality.STYLE_RULES)
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > quality.MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        documents.select(
            "doc_id", "text", F.inline_outer(let(split_words(text), compute_metrics))
        )
        .withColumn(
            "base_failed", (F.col("n_words") < quality.MIN_WORDS) | is_repetitive
        )
        .withColumn("kept", ~F.col("base_failed") & cascade.rejected_by(text).isNull())
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether it meets the rejection threshold."""
    documents = read(spark, data_dir)
    model = build_toxicity_model(documents, read(spark, data_dir, "labels"))
    return toxicity.with_toxicity(documents, model, "score").select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC32 of ``doc_id``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _build_span_report(
    df: DataFrame, spans: Column, pattern_spans: Column, kinds: tuple[str, ...]
) -> DataFrame:
    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
