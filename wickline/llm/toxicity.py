"""Toxicity classification by compression distance, with one zstandard dictionary per class.

A toxic document differs from an ordinary one by only a few words, whose effect on the compressed
length of a whole text or sentence is lost in noise. Each window is therefore a single word with its
boundaries, and the toxic dictionary is trained on the windows most predictive of the toxic label.
A window is a hit if it compresses well with that dictionary and clearly better than with the
ordinary one. Both thresholds and the weight of a hit are calibrated on held-out documents.
"""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import lengths_to_offsets, changes, lengths_to_run_ids
from wickline.llm.frames import bounded_sample, text_or_empty
from wickline.llm.words import to_binary_array, flatten_to_bytes, text_slices

_BATCH_BYTES = 4 * 2**20
_SPLIT_BYTES = 2**20
_DICTIONARY_WINDOWS = 8000
_GAP_BYTES = 2**19
_N_FOLDS = 4
_MIN_LIFT = 12
_MIN_GAIN_CANDIDATES = (1, 4, 8)
_PADDING = np.uint32(0xFFFFFFFF)
_PADDING_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
# Non-ASCII quotation marks and other punctuation to trim from words.
_UNICODE_PUNCTUATION = "«»“”„‘’‚…–—¡¿"

_MODEL_SCHEMA = """toxic_dictionary binary, ordinary_dictionary binary, longest_hit long, least_gain long,
    background double, hit_strength double"""


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries, hit thresholds and calibrated toxicity probabilities."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    longest_hit: int
    least_gain: int
    background: float
    hit_strength: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, as a noisy-OR over its distinct hits."""
        windows, doc_idx, window_idx = _extract_windows(texts)
        lengths = compressed_lengths(self.toxic_dictionary, windows)
        is_hit = lengths <= self.longest_hit
        ordinary_lengths = compressed_lengths(
            self.ordinary_dictionary, windows.filter(is_hit)
        )
        is_hit[is_hit] = ordinary_lengths - lengths[is_hit] >= self.least_gain
        hit_counts = np.bincount(doc_idx[is_hit[window_idx]], minlength=len(texts))
        return 1 - (1 - self.background) * (1 - self.hit_strength) ** hit_counts


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 3000,
    max_text_bytes: int = 2**14,
) -> ToxicityModel:
    """Train a model on documents joined by ``doc_id`` to binary ``toxic`` labels (1 or 0).

    Uses at most ``sample_size`` documents per class, each no larger than ``max_text_bytes``. Null
    labels and ids are ignored, conflicting labels resolve to toxic, and identical texts are
    deduplicated. Without toxic examples, no text scores above 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") > 0).alias("toxic")
    )
    toxic_df, ordinary_df = (
        bounded_sample(
            valid_labels.where(F.col("toxic") == label), sample_size, "doc_id"
        )
        for label in (True, False)
    )
    sample = (
        documents.select("doc_id", "text")
        .where(F.octet_length(text_or_empty()) <= max_text_bytes)
        .join(F.broadcast(toxic_df.union(ordinary_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(F.make_valid_utf8(text_or_empty())).alias("text"))
    )

    def fit_sample(table: pa.Table) -> pa.Table:
        table = table.drop_null().sort_by("text")
        model = fit(table["text"].combine_chunks(), table["toxic"].to_numpy())
        return pa.Table.from_pylist([asdict(model)])

    # Fit on an executor so only the model is collected to the driver. The null row ensures the
    # task runs even if the sample is empty.
    examples = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = examples.union(documents.sparkSession.sql("SELECT NULL, NULL"))
    return ToxicityModel(
        *examples.groupBy().applyInArrow(fit_sample, _MODEL_SCHEMA).collect()[0]
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a text's toxicity score, from 0 to 1. Null or empty text has no hits."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _BATCH_BYTES)
        return pa.array(np.concatenate([model.scores(texts[rows]) for rows in slices]))

    return score_texts(F.make_valid_utf8(text))


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's toxicity score. No rows are dropped."""
    return documents.withColumn(output_col, toxicity(text_or_empty(), model))


def fit(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Train the dictionaries on all examples, and calibrate by cross-validation."""
    windows, doc_idx, window_idx = _extract_windows(texts)
    # Near-duplicates are adjacent after sorting, so assign folds in contiguous runs to avoid leakage.
    folds = doc_idx * _N_FOLDS * 8 // max(len(texts), _N_FOLDS * 8) % _N_FOLDS
    min_lengths_by_gain = {
        gain: np.full(len(texts), np.inf) for gain in _MIN_GAIN_CANDIDATES
    }
    for fold in range(_N_FOLDS):
        held_out = folds == fold
        toxic_dict, ordinary_dict = _build_dictionaries(
            windows, doc_idx[~held_out], window_idx[~held_out], is_toxic
        )
        unique_idx, inverse = np.unique(window_idx[held_out], return_inverse=True)
        lengths = compressed_lengths(toxic_dict, windows.take(unique_idx))[inverse]
        gains = (
            compressed_lengths(ordinary_dict, windows.take(unique_idx))[inverse]
            - lengths
        )
        for gain, min_lengths in min_lengths_by_gain.items():
            np.minimum.at(
                min_lengths,
                doc_idx[held_out][gains >= gain],
                lengths[gains >= gain] * 1.0,
            )

    def f1_score(thresholds: tuple[int, int]) -> float:
        is_flagged = min_lengths_by_gain[thresholds[1]] <= thresholds[0]
        return (
            2
            * (is_flagged & is_toxic).sum()
            / max(is_flagged.sum() + is_toxic.sum(), 1)
        )

    max_hit_length, min_gain = max(
        itertools.product(range(64), _MIN_GAIN_CANDIDATES), key=f1_score
    )
    is_flagged = min_lengths_by_gain[min_gain] <= max_hit_length
    false_omission_rate, precision = (
        (is_toxic[mask].sum() + 0.5) / (mask.sum() + 1)
        for mask in (~is_flagged, is_flagged)
    )
    background_rate = min(false_omission_rate, 0.5)
    return ToxicityModel(
        *_build_dictionaries(windows, doc_idx, window_idx, is_toxic),
        max_hit_length,
        min_gain,
        background_rate,
        max(1 - (1 - precision) / (1 - background_rate), 0.0),
    )


def compressed_lengths(dictionary: bytes, windows: pa.Array) -> np.ndarray:
    """Return the size in bytes of each window when compressed independently with a dictionary."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=6,
        window_log=20,
        hash_log=18,
        chain_log=20,
        write_content_size=False,
    )
    # Append a long gap so every match offset costs the same to encode, regardless of dictionary size.
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(_GAP_BYTES), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    content, offsets = _encode_windows(windows)
    spans = itertools.pairwise(offsets)
    return np.fromiter(
        (len(compress(content[start:end])) for start, end in spans), int, len(windows)
    )


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase words and parallel index arrays of (document, word) pairs."""
    slices = list(text_slices(texts, _SPLIT_BYTES)) or [slice(0, 0)]
    words, doc_idx, window_idx = zip(*(_tokenize_batch(texts[rows]) for rows in slices))
    windows = pa.concat_arrays(words).dictionary_encode()
    index_maps = np.split(windows.indices.to_numpy(), np.cumsum(list(map(len, words))))
    return (
        windows.dictionary,
        np.concatenate(
            [local_idx + rows.start for local_idx, rows in zip(doc_idx, slices)]
        ),
        np.concatenate(
            [mapping[local_idx] for local_idx, mapping in zip(window_idx, index_maps)]
        ),
    )


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    words = pc.ascii_split_whitespace(
        to_binary_array(_SEPARATOR_TO_SPACE[data], offsets).view(pa.string())
    )
    raw_words = words.flatten().dictionary_encode()
    windows = pc.utf8_trim(
        raw_words.dictionary, _UNICODE_PUNCTUATION
    ).dictionary_encode()
    window_idx = windows.indices.take(raw_words.indices).to_numpy()
    pairs = np.sort(
        lengths_to_run_ids(words.value_lengths().to_numpy()) << 32 | window_idx
    )
    pairs = pairs[
        changes(pairs) & (pairs & 2**32 - 1 != windows.dictionary.index("").as_py())
    ]
    return windows.dictionary, pairs >> 32, pairs & 2**32 - 1


def _encode_windows(windows: pa.Array) -> tuple[bytes, Sequence[int]]:
    """Encode windows as compressor input, returning the bytes and the window offsets.

    Each character is hashed to four bytes so that the cost of a dictionary miss is not lost when
    the output is rounded to whole bytes. The padding lets a match extend to the end of the window.
    """
    padded = "".join(
        f" {window} " + "\0" * _PADDING_LENGTH for window in windows.to_pylist()
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(windows).to_numpy() + 2 + _PADDING_LENGTH
    content = np.where(code_points > 0, code_points * _HASH_MULTIPLIER, _PADDING)
    return content.tobytes(), (lengths_to_offsets(lengths) * content.itemsize).tolist()


def _build_dictionaries(
    windows: pa.Array, doc_idx: np.ndarray, window_idx: np.ndarray, is_toxic: np.ndarray
) -> tuple[bytes, bytes]:
    """Build the toxic dictionary from each toxic text's most predictive windows, and the ordinary
    dictionary from the most frequent windows in ordinary texts."""
    in_toxic_doc = is_toxic[doc_idx]
    toxic_freq, ordinary_freq = (
        np.bincount(window_idx[mask], minlength=len(windows))
        for mask in (in_toxic_doc, ~in_toxic_doc)
    )
    lift = (
        toxic_freq
        / (ordinary_freq + 0.5)
        * (ordinary_freq.sum() + 1)
        / (toxic_freq.sum() + 1)
    )
    is_predictive = (toxic_freq > 4 * ordinary_freq + 1) & (
        (lift >= _MIN_LIFT) | (ordinary_freq == 0)
    )

    candidates = np.flatnonzero(in_toxic_doc & is_predictive[window_idx])
    candidates = candidates[
        np.lexsort((-lift[window_idx[candidates]], doc_idx[candidates]))
    ]
    is_best = changes(doc_idx[candidates])
    # A text's second-best window is often spurious, so it requires higher support.
    support = toxic_freq[window_idx[candidates]]
    is_second = np.roll(is_best, 1) & (support > np.maximum(np.roll(support, 1) / 6, 2))
    toxic_idx = np.unique(window_idx[candidates[is_best | is_second]])
    ordinary_idx = np.setdiff1d(np.flatnonzero(ordinary_freq), toxic_idx)

    def encode_dictionary(indices: np.ndarray, counts: np.ndarray) -> bytes:
        most_frequent = indices[
            np.argsort(counts[indices], kind="stable")[-_DICTIONARY_WINDOWS:]
        ]
        return bytes(8) + _encode_windows(windows.take(most_frequent))[0]

    return encode_dictionary(toxic_idx, toxic_freq), encode_dictionary(
        ordinary_idx, ordinary_freq
    )
