"""PII detection using validated regex patterns and a skip-chain conditional random field (CRF).

The patterns match fixed-format entities. The CRF labels every token from its word shape, its
neighbours and the pattern matches, which adds names and irregularly formatted contact details. Skip
edges link each capitalised word, number or address to a shared node for its stem within the
document, so a name introduced once is also detected where it appears without a cue.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    hash_rows,
    lengths_to_run_ids,
    concat_ranges,
)
from wickline.llm.crf import SkipChainCrf, TokenGraph, fit_crf
from wickline.llm.frames import bounded_sample, text_or_empty
from wickline.llm.pii_examples import AnnotatedExample, inject_synthetic_entities
from wickline.llm.spans import redact_spans
from wickline.llm.words import find_words, hash_spans, lower_ascii, text_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "person")

# (*SKIP) prevents retrying inside a run that just failed to match, which would take quadratic time.
_PATTERNS = {
    "email": regex.compile(
        rb"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(rb"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(rb"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
}

_BATCH_BYTES = 2**17
_LONG_EXAMPLE_INTERVAL = 25
_LONG_EXAMPLE_REPEATS = 50
_MAX_CUES = 1024
_MIN_CUE_MARGIN = 8
_MIN_CONFIDENCE = 0.8
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)

_OPENERS, _CLOSERS = b"\"'[<{", b"\"']>}.,;:!?"
_CHAR_CLASSES = (b"0123456789", b"@", b".", b"-/", b"()[]", b"+")
_DIGIT_OR_AT_MASK = 0b11
_LENGTH_BINS = (2, 3, 4, 5, 6, 8, 9, 12, 16)
_N_WORD_SHAPES = 3 * 2 ** len(_CHAR_CLASSES) * (len(_LENGTH_BINS) + 1)
_TRAILING_PUNCTUATION = (b".!?", b",;", b":")
_N_CONTEXTS = 3 * (len(_TRAILING_PUNCTUATION) + 1) ** 2

# Feature templates: (attribute, cardinality, offsets of the tokens it is read from).
_FEATURE_TEMPLATES = (
    ("word", _MAX_CUES + 1, (-2, -1)),
    ("form", _N_WORD_SHAPES, (0,)),
    ("marks", 2 ** len(_CHAR_CLASSES), (-1, 1)),
    ("setting", _N_CONTEXTS, (0,)),
    ("pattern", len(PATTERN_KINDS) + 1, (0,)),
)
_N_FEATURES = sum((size + 1) * len(offsets) for _, size, offsets in _FEATURE_TEMPLATES)


class Tokens:
    """Tokens and pattern matches for a batch of texts. Tokens exclude surrounding punctuation.

    Positions are byte offsets into ``data``. Labels are 1-based indices into ``KINDS``, with 0
    for non-entity tokens.
    """

    def __init__(self, texts: pa.Array):
        words = find_words(texts)
        self.data = words.data
        self.text_starts = words.text_starts
        self.bounds = words.bounds
        self.text = lengths_to_run_ids(np.diff(self.bounds))
        self.starts = words.starts.copy()
        self.ends = words.ends.copy()
        is_opener = _build_byte_class_table([_OPENERS]) > 0
        is_closer = _build_byte_class_table([_CLOSERS]) > 0
        for _ in range(2):
            self.ends -= is_closer[self.data[self.ends - 1]] & (
                self.ends - self.starts > 1
            )
        self.starts += is_opener[self.data[self.starts]] & (self.ends - self.starts > 1)

        self._lower = lower_ascii(self.data)
        self._ending = _build_byte_class_table(_TRAILING_PUNCTUATION)[
            self.data[words.ends - 1]
        ]
        class_bits = (1 << _build_byte_class_table(_CHAR_CLASSES) >> 1).astype(np.uint8)
        token_bounds = np.c_[self.starts, self.ends].ravel()
        self._marks = np.bitwise_or.reduceat(class_bits[self.data], token_bounds)[::2]
        self.hashes = hash_spans(self._lower, self.starts, self.ends)
        self.matches = np.array(list(self._match_patterns()), np.int64).reshape(-1, 3)

    def labels(self, spans: np.ndarray) -> np.ndarray:
        """Convert (label, start, end) span rows to per-token labels."""
        first_tokens = np.searchsorted(self.ends, spans[:, 1], side="right")
        counts = np.maximum(np.searchsorted(self.starts, spans[:, 2]) - first_tokens, 0)
        labels = np.zeros(len(self.starts), np.int64)
        labels[concat_ranges(first_tokens, counts)] = np.repeat(spans[:, 0], counts)
        return labels

    def graph(self, cues: np.ndarray) -> TokenGraph:
        """Build the CRF features and edges, given the sorted hashes of the cue words."""
        case = self._case()
        cue_idx = np.searchsorted(cues, self.hashes)
        bin_lookup = np.searchsorted(
            _LENGTH_BINS, np.arange(_LENGTH_BINS[-1] + 1), side="right"
        )
        length_bin = bin_lookup.take(self.ends - self.starts, mode="clip")
        # Treat a line start as a sentence start. The buffer ends in a line feed, so this also
        # holds at offset 0.
        prev_punct = np.where(
            self.data[self.starts - 1] == 10, 1, np.roll(self._ending, 1)
        )
        attributes = {
            "word": np.where(
                cues.take(cue_idx, mode="clip") == self.hashes, cue_idx + 1, 0
            ),
            "form": (
                length_bin * (self._marks > 0) * 2 ** len(_CHAR_CLASSES) + self._marks
            )
            * 3
            + case,
            "marks": self._marks.astype(np.int64),
            "setting": (prev_punct * (len(_TRAILING_PUNCTUATION) + 1) + self._ending)
            * 3
            + case,
            "pattern": self.labels(self.matches),
        }
        in_bounds = {offset: self._has_neighbour(offset) for offset in range(-2, 2)}
        features, base_index = [], 0
        for name, size, offsets in _FEATURE_TEMPLATES:
            for offset in offsets:
                values = np.roll(attributes[name], -offset)
                features.append(base_index + np.where(in_bounds[offset], values, size))
                base_index += size + 1
        mentions = np.flatnonzero((case == 1) | (self._marks & _DIGIT_OR_AT_MASK > 0))
        return TokenGraph(features, in_bounds[1], *self._skip_edges(mentions))

    def _has_neighbour(self, offset: int) -> np.ndarray:
        mask = np.ones(len(self.starts) + 2, bool)
        for step in range(abs(offset)):
            mask[self.bounds + step if offset < 0 else self.bounds - step - 1] = False
        return mask[:-2]

    def _case(self) -> np.ndarray:
        """Return 1 for capitalised tokens, 2 if the second letter is also uppercase, else 0."""
        is_upper = np.char.isupper(np.arange(0x800, dtype=np.uint32).view("U1"))
        first, second = (self.data[self.starts + i].astype(np.int32) for i in (0, 1))
        initial = np.where(
            first >> 5 == 6, (first & 31) << 6 | second & 63, first * (first < 128)
        )
        return is_upper[initial] * (1 + is_upper[second * (second < 128)])

    def _skip_edges(self, mentions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return mentions that share a stem within a text, and their stem hashes, sorted by hash.

        A stem is the case-insensitive token prefix before the first punctuation delimiter.
        """
        delimiters = np.append(
            np.flatnonzero(_build_byte_class_table([b"'.@_"])[self.data]),
            len(self.data),
        )
        starts = self.starts[mentions]
        next_delimiters = delimiters[np.searchsorted(delimiters, starts, side="right")]
        ends = np.minimum(next_delimiters, self.ends[mentions])
        stems = hash_rows(hash_spans(self._lower, starts, ends), self.text[mentions])
        order = np.argsort(stems, kind="stable")
        _, counts = find_equal_runs(stems[order])
        order = order[np.repeat(counts > 1, counts)]
        return mentions[order], stems[order]

    def _match_patterns(self) -> Iterator[tuple[int, int, int]]:
        """Yield (label, start, end) for each validated pattern match.

        Every match contains a digit or ``@``, so texts with neither are skipped.
        """
        text_ends = np.append(self.text_starts[1:], len(self.data))
        for text_idx in np.unique(self.text[self._marks & _DIGIT_OR_AT_MASK > 0]):
            start = self.text_starts[text_idx]
            content = self.data[start : text_ends[text_idx]].tobytes()
            for label, (kind, pattern) in enumerate(_PATTERNS.items(), 1):
                for match in pattern.finditer(content):
                    if _is_valid_match(kind, match[0]):
                        yield label, start + match.start(), start + match.end()


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF and the hashes of its cue words."""

    crf: SkipChainCrf
    cues: np.ndarray

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Detect PII spans in an Arrow array of texts. See ``with_pii`` for the output format."""
        tokens = Tokens(texts)
        detections = np.concatenate([tokens.matches, self._entities(tokens)])
        labels, starts, ends = detections.T
        text_idx = np.searchsorted(tokens.text_starts, starts, side="right") - 1
        continuation_bytes = np.flatnonzero(tokens.data >> 6 == 2)
        starts, ends, text_starts = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (starts, ends, tokens.text_starts[text_idx])
        )
        spans = pa.record_batch(
            {
                "kind": pa.array(KINDS).take(labels - 1),
                "start": starts - text_starts,
                "end": ends - text_starts,
                "by_pattern": np.arange(len(detections)) < len(tokens.matches),
            }
        ).take(np.lexsort((starts, labels, text_idx)))
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, spans.to_struct_array())

    def _entities(self, tokens: Tokens) -> np.ndarray:
        """Return (label, start, end) for confident CRF entities that overlap no pattern match."""
        marginals = self.crf.marginals(tokens.graph(self.cues))
        labels = np.zeros(len(tokens.starts), np.int64)
        label_idx, token_idx = np.nonzero(marginals[1:] >= _MIN_CONFIDENCE)
        labels[token_idx] = label_idx + 1
        first_idx, counts = find_equal_runs(labels, tokens.text)
        cum_matched = lengths_to_offsets(tokens.labels(tokens.matches) > 0)
        is_new = (labels[first_idx] > 0) & (
            cum_matched[first_idx + counts] == cum_matched[first_idx]
        )
        first_idx, last_idx = first_idx[is_new], (first_idx + counts - 1)[is_new]
        return np.c_[labels[first_idx], tokens.starts[first_idx], tokens.ends[last_idx]]


def generate_synthetic_examples(
    documents: DataFrame, sample_size: int = 600, passage_length: int = 300
) -> list[AnnotatedExample]:
    """Generate ``sample_size`` annotated examples, each from a passage of a sampled document."""
    sample_df = bounded_sample(
        documents.select("doc_id", "text"), sample_size, "doc_id"
    )
    max_offset = F.greatest(F.length(text_or_empty()) - passage_length, F.lit(0))
    start = F.pmod(F.hash("doc_id"), max_offset + 1) + 1
    passages_df = sample_df.select(
        F.substr(F.make_valid_utf8(text_or_empty()), start, F.lit(passage_length))
    )
    passages = sorted(row[0] for row in passages_df.collect()) or [""]
    return [
        inject_synthetic_entities(
            passages[i % len(passages)],
            i,
            0 if i % _LONG_EXAMPLE_INTERVAL else _LONG_EXAMPLE_REPEATS,
        )
        for i in range(sample_size)
    ]


def train_pii_model(examples: Sequence[AnnotatedExample]) -> PiiModel:
    """Train the CRF on annotated examples, treating pattern matches as additional annotations."""
    tokens = Tokens(pa.array([example.text for example in examples], pa.string()))
    annotations = [
        (
            KINDS.index(kind) + 1,
            *(text_start + len(text[:pos].encode()) for pos in (start, end)),
        )
        for text_start, (text, spans) in zip(tokens.text_starts, examples)
        for kind, start, end in spans
    ]
    labels = tokens.labels(
        np.array([*annotations, *tokens.matches], np.int64).reshape(-1, 3)
    )
    cues = _select_cue_words(tokens.hashes, labels > 0)
    return PiiModel(
        fit_crf(tokens.graph(cues), labels, _N_FEATURES, len(KINDS) + 1), cues
    )


def with_pii(
    documents: DataFrame, model: PiiModel, output_col: str = "pii"
) -> DataFrame:
    """Add a column of the PII spans in each full text, replacing ``output_col`` if it exists.

    Spans have ``kind``, ``start``, ``end`` and ``by_pattern`` fields and are sorted in ``KINDS``
    order, then by start. Null and empty texts have no spans. All rows are preserved, and each
    result depends only on that row's text. Texts are labelled without chunking, which takes about
    100 times the text's size in memory.
    """
    return documents.withColumn(output_col, _detect_pii_spans(text_or_empty(), model))


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace detected PII with a redaction marker. Nulls and texts without PII are unchanged."""
    return documents.withColumn(
        "text", redact_spans(F.col("text"), _detect_pii_spans(text_or_empty(), model))
    )


def _select_cue_words(hashes: np.ndarray, is_entity: np.ndarray) -> np.ndarray:
    """Select words that usually precede an entity. Features for other words would overfit."""
    precedes_entity = np.roll(is_entity, -1) | np.roll(is_entity, -2)
    vocab, inverse, counts = np.unique(
        hashes[~is_entity], return_inverse=True, return_counts=True
    )
    margin = 2 * np.bincount(inverse, precedes_entity[~is_entity], len(vocab)) - counts
    top_idx = np.argsort(-margin, kind="stable")[: _MAX_CUES - 1]
    return np.union1d(vocab[top_idx[margin[top_idx] >= _MIN_CUE_MARGIN]], np.uint64(0))


def _detect_pii_spans(text: Column, model: PiiModel) -> Column:
    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = text_slices(texts, _BATCH_BYTES)
        return pa.concat_arrays([model.spans(texts[batch]) for batch in batches])

    return detect_spans(text)


def _build_byte_class_table(classes: Sequence[bytes]) -> np.ndarray:
    """Build a lookup table from each byte to its 1-based class ID, or 0 if it has no class."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


def _is_valid_match(kind: str, candidate: bytes) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in candidate.split(b".")
        )
    digits = [byte - ord("0") for byte in candidate if chr(byte).isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
