"""Credential detection in text, using only built-in Spark functions.

Regular expressions match secrets with a known format. To detect the rest, each long token is
classified by the log-likelihood ratio of two character-level Markov models, one trained on random
strings and one on ordinary identifiers.
"""

import json
import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import bounded_sample, let, text_or_empty
from wickline.llm.spans import find_match_spans, preceding_max_ends, redact_spans

# Known formats: an assignment to a credential-like name, a cloud access key, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_STRING_PATTERN = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MIN_ASSIGNED_VALUE_LENGTH = 8
_MIN_TOKEN_LENGTH = 16
_MIN_DISTINCT_CHARS = 8
_MAX_SAMPLE_LENGTH = 64
_SMOOTHING_WEIGHT = 0.05

# Common words in source code identifiers.
_CODE_WORDS = """
abstract access account action adapter address allow application array async attribute
authentication background binary boolean buffer builder button cache callback change channel check
class client close column command component configuration connection constant content context
controller count create current database debug default delete dependency description destroy dialog
directory display document download dynamic element enable encoding engine error event exception
execute export extension factory field file filter format frame function generic get global group
handler header helper history identifier image implementation import index information initialize
input instance interface international item java json keyboard label language layout length level
library limit listener load manager mapping maximum memory message method module name network node
notify number object offset option output override package parameter parse path payload policy
position private process project property provider proxy public query queue random range reader
record reference registry remove repository request resource response result return runtime schedule
search security select sequence serializer server service session setting snapshot socket source
status storage stream string success support switch symbol system table target task template thread
timeout transaction type unknown update user utility validate value variable vector version view
visible warning widget window worker wrapper
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character transition."""

    log_ratios: list[float]

    def log_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats, positive if it looks random."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token), F.lit(0.0), lambda acc, idx: acc + table[idx]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on the ``token`` and ``is_random`` columns.

    Rows with nulls and characters outside the token alphabet are ignored. Each model is smoothed
    with a uniform distribution so that unseen transitions have a bounded weight.
    """
    cleaned = F.regexp_replace("token", f"(?s)(?!{_TOKEN_CHAR_PATTERN}).", "")
    bigrams = samples.select(
        "is_random", F.explode(_transition_indices(cleaned)).alias("step")
    )
    counts = {
        (row[0], row[1]): row[2]
        for row in bigrams.groupBy(bigrams.columns).count().collect()
    }

    def compute_log_probs(is_random: bool) -> list[float]:
        log_probs, size = [], len(_ALPHABET)
        for row_offset in range(0, size**2, size):
            row_counts = [
                counts.get((is_random, row_offset + i), 0) + 0.1 for i in range(size)
            ]
            scale = (1 - _SMOOTHING_WEIGHT) / sum(row_counts)
            log_probs += [
                math.log(count * scale + _SMOOTHING_WEIGHT / size)
                for count in row_counts
            ]
        return log_probs

    pairs = zip(compute_log_probs(True), compute_log_probs(False))
    return RandomnessModel([round(random - ordinary, 2) for random, ordinary in pairs])


def generate_labelled_samples(
    documents: DataFrame, sample_size: int = 2000
) -> DataFrame:
    """Generate labelled training tokens for a corpus without manual labels.

    Negative examples are up to 20 words from each of at most ``sample_size`` documents, plus
    ``sample_size`` synthetic identifiers per common naming style. Positive examples are
    ``sample_size`` digests per common key encoding.
    """
    texts = bounded_sample(documents.select("doc_id", "text"), sample_size, "doc_id")
    word_pattern = rf"(?<![^\s])[A-Za-z][a-z]{{2,{_MAX_SAMPLE_LENGTH}}}(?![^\s.,])"
    words = F.slice(
        F.regexp_extract_all(text_or_empty(), F.lit(word_pattern), 0), 1, 20
    )
    samples = texts.select(
        F.explode(words).alias("token"), F.lit(False).alias("is_random")
    )

    def hash_to_bucket(salt: int, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n_buckets))

    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    parts = [
        vocabulary[hash_to_bucket(salt, len(_CODE_WORDS)).cast("int")]
        for salt in range(3)
    ]
    identifiers = F.array(
        F.concat(parts[0], *map(F.initcap, parts[1:]), hash_to_bucket(3, 100)),
        F.concat_ws("_", *parts, hash_to_bucket(4, 10**8)),
        F.upper(F.concat_ws("_", *parts)),
        F.concat_ws("-", parts[0], hash_to_bucket(5, 3000), parts[1]),
        F.concat_ws(
            "/", parts[0], hash_to_bucket(6, 3000), F.initcap(parts[1]), parts[2]
        ),
    )
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    keys = F.array(
        F.left(digest, F.lit(32)),
        F.upper(F.right(digest, F.lit(16))),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        *(
            to_case(F.translate(F.left(base64, F.lit(24)), "+/", ""))
            for to_case in (F.upper, F.lower)
        ),
    )
    ids_df = documents.sparkSession.range(sample_size, numPartitions=1)
    for tokens, is_random in ((identifiers, False), (keys, True)):
        samples = samples.union(ids_df.select(F.explode(tokens), F.lit(is_random)))
    return samples


def secret_spans(
    text: Column, model: RandomnessModel, threshold: float = 10.0
) -> Column:
    """Return the spans of all secrets in a text, ordered by start and then kind.

    Kinds are ``assign`` (the name with its value of eight or more characters), ``access``, ``hex``
    and ``random`` (a token whose log-likelihood ratio exceeds ``threshold`` and that is not
    contained in another span). Spans of different kinds may overlap. Null or empty text has none.
    """

    def has_min_value_length(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_random(token: Column) -> Column:
        has_min_distinct = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
        )
        return (
            model.log_ratio(F.rtrim(token, F.lit("="))) > threshold
        ) & has_min_distinct

    def find_spans(
        order: int, kind: str, pattern: str, predicate: Callable[[Column], Column]
    ) -> Column:
        spans = F.transform(
            F.filter(
                find_match_spans(text, pattern), lambda match: predicate(match["value"])
            ),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(order).alias("order"),
                match["end"].alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )
        # Most texts contain no secrets, so only compute offsets when there is a valid match.
        has_match = F.exists(F.regexp_extract_all(text, F.lit(pattern), 0), predicate)
        return F.when(has_match, spans).otherwise(F.array())

    def drop_contained_model_spans(spans: Column) -> Column:
        return let(
            preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["kind"] != MODEL_KIND)
                | (span["end"] > max_ends[i]),
            ),
        )

    rules = [
        (_ASSIGNMENT_PATTERN, has_min_value_length),
        (_ACCESS_KEY_PATTERN, lambda _: F.lit(True)),
        (_HEX_STRING_PATTERN, lambda _: F.lit(True)),
        (f"{_TOKEN_CHAR_PATTERN}{{{_MIN_TOKEN_LENGTH},}}={{0,2}}", is_random),
    ]
    ordered_rules = enumerate(zip((*PATTERN_KINDS, MODEL_KIND), rules))
    all_spans = F.concat(
        *(find_spans(order, kind, *rule) for order, (kind, rule) in ordered_rules)
    )
    return F.transform(
        let(F.sort_array(all_spans), drop_contained_model_spans),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def with_secrets(
    documents: DataFrame, model: RandomnessModel, output_col: str = "secrets"
) -> DataFrame:
    """Add or replace ``output_col`` with each row's ``secret_spans``. No rows are dropped."""
    return documents.withColumn(output_col, secret_spans(text_or_empty(), model))


def redact_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace each secret with a marker. Null texts and texts without secrets are unchanged."""
    text = F.col("text").cast("string")
    redacted = let(secret_spans(text, model), lambda spans: redact_spans(text, spans))
    return documents.withColumn("text", redacted)


def _transition_indices(token: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def encode_bigrams(codes: Column) -> Column:
        indices = F.transform(
            codes, lambda code, i: F.get(codes, i - 1) * len(_ALPHABET) + code
        )
        return F.slice(indices, 2, F.size(codes) - 1)

    codes = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(_ALPHABET)) - 1
    )
    return let(codes, encode_bigrams)
