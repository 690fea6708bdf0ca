"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

Documents that share a PartEnum signature form a *bucket*, and every similar pair shares a bucket.
Pairs are never enumerated, since a bucket may hold a third of the corpus. Instead, candidates are
verified in *tiles* of bounded size, each returning only enough edges to connect its components:

1. Candidates are grouped by primary bucket (``home``, the smallest id in any of their buckets),
   with one tile per group. Large groups are split into blocks whose tiles overlap in a tree
   structure. This connects a group of duplicates with linear work.
2. Buckets whose members are still neither connected nor compared get one tile per pair of blocks
   that co-occur in them, containing only the co-occurring members. This ensures no link is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    lengths_to_offsets,
    changes,
    find_equal_runs,
    hash_rows,
    concat_ranges,
)
from wickline.llm.frames import (
    sort_partitions_deterministically,
    materialized,
    text_or_empty,
)
from wickline.llm.packets import PACKETS, Records, Shards, unpack_records
from wickline.llm.partenum import JaccardSimilarity
from wickline.llm.words import split_batches, text_slices
from wickline.operators.components import connected_components
from wickline.operators.joins import skew_join

_BATCH_BYTES = 2 * 2**20
_SHINGLES_PER_SHARD = 2**21
_SLOTS = 2**24
_COMMON_SLOTS = 2**19
_HOT_SIGNATURE_THRESHOLD = 3
_BLOCK_DOCUMENTS = 384
_VERSION_KEY = ["component_id", "version"]


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, including
    its own. Shingles are compared by 64-bit hash. Null, empty and blank texts match nothing. Rows
    with the same id are treated as one document, linked through any of their texts. Rows with a
    null id get a null component. Other columns are ignored. Each task compares at most three blocks
    of about ``block_bytes`` of text at a time.
    """
    assignments, _, _ = _assign_components(documents, similarity, block_bytes)
    return assignments.drop("version")


def near_duplicate_links(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return :func:`near_duplicate_groups` plus ``n_links``, the number of other similar rows.

    Rows with a null id or no words have no links, and duplicate rows link to each other. Identical
    shingle sets are compared once and weighted by their row count. Distinct sets are compared only
    against blocks they share a bucket with. The cost is still quadratic in the number of near
    duplicates, so prefer :func:`near_duplicate_groups` when link counts are not needed.
    """

    @F.arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            similarity.shingle_sets(texts[text_slice])
            for text_slice in text_slices(texts, _BATCH_BYTES)
        )
        return pa.array(
            np.concatenate([batch.fingerprints() for batch in shingle_batches]).view(
                np.int64
            )
        )

    assignments, buckets, candidates = _assign_components(
        documents, similarity, block_bytes
    )
    assignments = materialized(assignments)
    linkable_docs = assignments.where("doc_id IS NOT NULL AND n_shingles > 0")
    versions = materialized(
        linkable_docs.groupBy(*_VERSION_KEY).agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    multi_version_components = (
        versions.groupBy("component_id").count().where("count > 1")
    )
    # An id may have several texts, so the join key includes the version.
    texts = candidates.select(
        "doc_id", "text", "weight", fingerprint_texts("text").alias("version")
    )
    texts = texts.join(
        skew_join(versions, multi_version_components, ["component_id"], "left_semi"),
        ["doc_id", "version"],
    )
    texts = materialized(texts.dropDuplicates(["doc_id", "version"]))

    tiles = _build_link_count_tiles(
        _split_into_blocks(texts, "component_id"), buckets, linkable_docs
    )
    same_version_counts = versions.where("copies > 1").select(
        *_VERSION_KEY, (F.col("copies") - 1).alias("n_links")
    )
    counts = _link_counts(tiles, similarity).unionByName(same_version_counts)
    counts = counts.groupBy(*_VERSION_KEY).agg(F.sum("n_links").alias("n_links"))
    return skew_join(assignments, counts, _VERSION_KEY, "left").select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    All columns are preserved. Rows with a null id belong to no group and are always kept.
    """
    groups = near_duplicate_groups(documents, similarity)
    duplicate_ids = (
        groups.where("component_id != doc_id").select("doc_id").hint("shuffle_hash")
    )
    canonical_docs = documents.where("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return documents.where("doc_id IS NULL").unionByName(
        canonical_docs.dropDuplicates(["doc_id"])
    )


def _assign_components(
    documents: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's component and version, the candidate buckets, and the candidate texts."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    shingle_profile = materialized(_profile_shingles(texts, similarity))
    buckets = materialized(
        _build_candidate_buckets(
            texts.where("doc_id IS NOT NULL"), shingle_profile, similarity
        )
    )
    candidates = texts.join(
        _assign_primary_buckets(buckets).hint("shuffle_hash"), "doc_id"
    ).distinct()
    candidates = materialized(_with_block_weight(candidates, block_bytes))

    primary_blocks = _split_into_blocks(candidates, "home")
    tree_nodes = F.explode(F.array_distinct(F.array("part", F.expr("part DIV 2"))))
    tiles = primary_blocks.withColumn("node", tree_nodes).withColumn(
        "tile", F.xxhash64("home", "node")
    )
    components = connected_components(_link_within_tiles(tiles, similarity))

    unresolved_tiles = _build_unresolved_tiles(
        buckets, primary_blocks.drop("text"), components
    )
    extra_edges = _link_within_tiles(
        unresolved_tiles.join(candidates, "doc_id"), similarity
    )
    components = connected_components(components.union(extra_edges)).withColumnRenamed(
        "id", "doc_id"
    )
    assignments = shingle_profile.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        "version",
    )
    return assignments, buckets, candidates


def _profile_shingles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's shingle count and the hash slots of its shingles that are frequent in its batch.

    ``version`` is the fingerprint of the row's shingle set.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * _BATCH_BYTES):
            shingle_sets = similarity.shingle_sets(batch["text"])
            order = np.argsort(shingle_sets.elements)
            starts, doc_counts = find_equal_runs(shingle_sets.elements[order])
            common_indices = np.sort(
                order[starts[doc_counts >= _HOT_SIGNATURE_THRESHOLD]]
            )
            slots = (shingle_sets.elements[common_indices] % np.uint64(_SLOTS)).astype(
                np.int32
            )
            slots = pa.ListArray.from_arrays(
                np.searchsorted(common_indices, lengths_to_offsets(shingle_sets.sizes)),
                slots,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "version": shingle_sets.fingerprints().view(np.int64),
                    "slots": slots,
                }
            )

    return texts.mapInArrow(
        profile_batches, "doc_id long, n_shingles long, version long, slots array<int>"
    )


def _build_boilerplate_bitmap(shingle_profile: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of boilerplate shingles. It affects performance, never results."""
    counts = (
        shingle_profile.select(F.explode("slots").alias("slot")).groupBy("slot").count()
    )
    top_slots = counts.orderBy(F.desc("count"), "slot").limit(_COMMON_SLOTS).toArrow()
    is_common = np.zeros(_SLOTS, bool)
    is_common[top_slots["slot"].to_numpy()] = True
    return np.packbits(is_common)


def _build_candidate_buckets(
    texts: DataFrame, shingle_profile: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``bucket`` and ``members`` for signatures shared by multiple documents.

    A signature that is hot within one batch is already known to be shared. Only one of its
    documents goes to the signature's unsalted shard, to match documents from other batches; the
    rest are salted, so the bucket spans several rows. Other buckets are keyed by a hash of their
    members, which deduplicates the hundreds of buckets two copies share before they become rows.
    """
    total_shingles = shingle_profile.agg(F.sum("n_shingles")).first()[0] or 0
    # Signatures can be truncated, because a hash collision only adds an extra candidate.
    truncated_bits = np.uint64(max(64 - total_shingles.bit_length() - 20, 0))
    shards = Shards(total_shingles / _SHINGLES_PER_SHARD, key=_salted_key)
    boilerplate_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_boilerplate_bitmap(shingle_profile)
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(boilerplate_broadcast.value).view(bool)
        for batch in split_batches(batches, _BATCH_BYTES):
            row_indices, signatures = _compute_signatures(
                batch["text"], similarity, is_common
            )
            yield shards.pack(
                _salt_signatures(
                    signatures >> truncated_bits,
                    batch["doc_id"].to_numpy()[row_indices],
                )
            )

    def bucket_by_signature(group: pa.Table) -> pa.Table:
        signatures, doc_ids, salts = unpack_records(group)
        order = np.argsort(signatures)
        is_first = changes(signatures[order])
        order = order[~(is_first & np.append(is_first[1:], True)) | (salts[order] > 0)]
        order = order[np.lexsort((doc_ids[order], signatures[order]))]
        signatures = signatures[order]
        doc_ids = doc_ids[order]

        starts, sizes = find_equal_runs(signatures)
        is_hot = np.maximum.reduceat(salts[order], starts) > 0
        membership_hashes = np.add.reduceat(
            hash_rows(doc_ids, np.repeat(sizes, sizes)), starts
        )
        buckets = np.where(is_hot, signatures[starts], membership_hashes)
        salts = is_hot * (2 + 2 * group["shard"][0].as_py())
        distinct_indices = np.unique(buckets, return_index=True)[1]
        buckets, salts = (
            np.repeat(values[distinct_indices], sizes[distinct_indices])
            for values in (buckets, salts)
        )
        members = doc_ids[
            concat_ranges(starts[distinct_indices], sizes[distinct_indices])
        ]
        return pa.table(shards.pack([buckets, members, salts]))

    def collect_distinct_members(group: pa.Table) -> pa.Table:
        buckets, doc_ids, _ = unpack_records(group)
        order = np.lexsort((doc_ids, buckets))
        order = order[changes(buckets[order], doc_ids[order])]
        starts, sizes = find_equal_runs(buckets[order])
        members = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), doc_ids[order].view(np.int64)
        )
        return pa.table(
            {"bucket": buckets[order[starts]].view(np.int64), "members": members}
        )

    signature_packets = shards.routed(
        sort_partitions_deterministically(texts).mapInArrow(emit_signatures, PACKETS)
    )
    bucket_packets = shards.routed(
        signature_packets.groupBy("shard").applyInArrow(bucket_by_signature, PACKETS)
    )
    return bucket_packets.groupBy("shard").applyInArrow(
        collect_distinct_members, "bucket long, members array<long>"
    )


def _compute_signatures(
    texts: pa.Array, similarity: JaccardSimilarity, is_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and their signatures.

    Signatures are computed once per distinct shingle set. Rows with identical non-empty sets also
    get the set's fingerprint as a shared signature.
    """
    shingle_sets = similarity.shingle_sets(texts)
    fingerprints = shingle_sets.fingerprints()
    _, first_indices, inverse_indices, counts = np.unique_all(fingerprints)
    is_first = first_indices[inverse_indices] == np.arange(len(inverse_indices))
    set_indices, signatures = similarity.signatures(
        shingle_sets.where(is_first), is_common
    )
    duplicate_indices = np.flatnonzero(
        (counts[inverse_indices] > 1) & (shingle_sets.sizes > 0)
    )
    row_indices = np.concatenate(
        [np.flatnonzero(is_first)[set_indices], duplicate_indices]
    )
    return row_indices, np.concatenate([signatures, fingerprints[duplicate_indices]])


def _salt_signatures(signatures: np.ndarray, doc_ids: np.ndarray) -> Records:
    """Add a salt: 0 by default; for a hot signature, 1 for one document and 2 or more for the rest."""
    order = np.argsort(signatures)
    _, doc_counts = find_equal_runs(signatures[order])
    batch_salt = 2 + int(signatures.sum()) % 60_000
    salts = np.repeat(doc_counts >= _HOT_SIGNATURE_THRESHOLD, doc_counts) * np.where(
        concat_ranges(0, doc_counts) == 0, 1, batch_salt
    )
    return [signatures[order], doc_ids[order], salts]


def _salted_key(records: Records) -> np.ndarray:
    """Return the salted shard key. Salts 0 and 1 both map to the bucket's unsalted shard."""
    buckets, _, salts = records
    return hash_rows(buckets, salts // 2)


def _assign_primary_buckets(buckets: DataFrame) -> DataFrame:
    min_ids = buckets.groupBy("bucket").agg(
        F.min(F.array_min("members")).alias("lowest")
    )
    members = skew_join(buckets, min_ids, ["bucket"], "inner").select(
        F.explode("members").alias("doc_id"), "lowest"
    )
    return members.groupBy("doc_id").agg(F.min("lowest").alias("home"))


def _with_block_weight(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``weight``, the fraction of a block's capacity that each text uses."""
    weight = F.greatest(
        F.octet_length("text") / block_bytes, F.lit(1 / _BLOCK_DOCUMENTS)
    )
    # Decimal sums are order-independent, so block assignments are the same on every evaluation.
    return texts.withColumn("weight", weight.cast("decimal(18, 4)"))


def _split_into_blocks(df: DataFrame, group: str) -> DataFrame:
    """Hash-partition each group into ``parts`` blocks of weight about 1, adding each row's ``part``."""
    block_counts = df.groupBy(group).agg(F.ceil(F.sum("weight")).alias("parts"))
    with_block_counts = skew_join(
        df, block_counts.where("parts > 1"), [group], "left"
    ).fillna(1, "parts")
    return with_block_counts.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))


def _link_within_tiles(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Link each document to the smallest id in its connected component within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
        min_ids = doc_ids[similarity.components(shingle_sets)]
        return pa.table(
            {"id": doc_ids[min_ids < doc_ids], "component": min_ids[min_ids < doc_ids]}
        )

    tiles = tiles.select("tile", "doc_id", "text")
    return tiles.groupBy("tile").applyInArrow(verify_tile, "id long, component long")


def _build_link_count_tiles(
    blocks: DataFrame, buckets: DataFrame, linkable_docs: DataFrame
) -> DataFrame:
    """Return one row per version and ``other`` block of its component that shares a bucket with it.

    Signatures may have been computed for any row of a version, so the buckets of all its rows in
    ``linkable_docs`` are included.
    """
    multi_block_versions = blocks.where("parts > 1")
    doc_blocks = skew_join(
        linkable_docs,
        multi_block_versions.select(*_VERSION_KEY, "part"),
        _VERSION_KEY,
        "inner",
    )
    members = buckets.select("bucket", F.explode("members").alias("doc_id")).join(
        doc_blocks, "doc_id"
    )
    bucket_blocks = materialized(
        members.groupBy("bucket", "component_id", "part").agg(
            F.collect_set("version").alias("versions")
        )
    )
    other_blocks = bucket_blocks.groupBy("bucket", "component_id").agg(
        F.collect_list("part").alias("others")
    )
    candidate_blocks = (
        skew_join(bucket_blocks, other_blocks, ["bucket", "component_id"], "inner")
        .repartition("component_id", "part")
        .select("component_id", "part", F.explode("others").alias("other"), "versions")
        .select("component_id", "part", "other", F.explode("versions").alias("version"))
        .groupBy(*_VERSION_KEY, "part")
        .agg(F.collect_set("other").alias("others"))
    )
    multi_block_tiles = multi_block_versions.join(
        candidate_blocks, [*_VERSION_KEY, "part"]
    ).withColumn("other", F.explode("others"))
    single_block_tiles = blocks.where("parts = 1").withColumn("other", F.col("part"))
    return single_block_tiles.unionByName(multi_block_tiles.drop("others"))


def _link_counts(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """For each version and ``other`` block, sum the ``copies`` of similar versions in that block."""

    def count_links(tile: pa.Table) -> pa.Table:
        parts, other_parts, copies = (
            tile[name].to_numpy() for name in ("part", "other", "copies")
        )
        shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
        n_links = (
            similarity.links(shingle_sets) & (other_parts[:, None] == parts)
        ) @ copies
        return tile.select(_VERSION_KEY).append_column("n_links", pa.array(n_links))

    block_pair_cols = {
        "low": F.least("part", "other"),
        "high": F.greatest("part", "other"),
    }
    tiles = tiles.select(*_VERSION_KEY, "part", "other", "copies", "text").withColumns(
        block_pair_cols
    )
    return tiles.groupBy("component_id", *block_pair_cols).applyInArrow(
        count_links, "component_id long, version long, n_links long"
    )


def _build_unresolved_tiles(
    buckets: DataFrame, primary_blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``tile`` and ``doc_id`` for the candidate pairs that the first pass left unresolved.

    Documents are grouped into clusters (``clan``). A cluster is resolved (``is_settled``) if it
    needs no more internal comparisons: it is either a primary bucket that fit in one tile or a large
    connected component. The remaining documents of a large primary bucket form an unresolved cluster.
    """
    docs = primary_blocks.join(
        components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    docs = docs.withColumn("component", F.coalesce("component", "doc_id"))
    component_weights = (
        docs.where("parts > 1")
        .groupBy("component")
        .agg(F.sum("weight").alias("sizeable"))
    )
    docs = skew_join(
        docs, component_weights.where("sizeable > 0.25"), ["component"], "left"
    )
    clusters = docs.select(
        "doc_id",
        "weight",
        F.xxhash64("home", F.expr("IF(sizeable IS NULL, NULL, component)")).alias(
            "clan"
        ),
        F.expr("parts = 1 OR sizeable IS NOT NULL").alias("is_settled"),
    )
    blocks = _split_into_blocks(materialized(clusters), "clan").withColumn(
        "block", F.xxhash64("clan", "part")
    )

    members = buckets.select("bucket", F.explode("members").alias("doc_id")).join(
        blocks, "doc_id"
    )
    bucket_blocks = materialized(
        members.groupBy("bucket", "clan", "is_settled", "block").agg(
            F.collect_set("doc_id").alias("members")
        )
    )
    # Pair clusters before exploding their blocks, so no block pairs are generated within a resolved one.
    other_blocks = bucket_blocks.groupBy(
        "bucket", F.col("clan").alias("other_clan")
    ).agg(F.collect_list("block").alias("others"))
    block_pairs = skew_join(bucket_blocks, other_blocks, ["bucket"], "inner")
    block_pairs = block_pairs.where("clan != other_clan OR NOT is_settled").select(
        "block", F.explode("others").alias("other"), "members"
    )
    distinct_members = F.array_distinct(F.flatten(F.collect_list("members")))
    return (
        block_pairs.groupBy("block", "other")
        .agg(distinct_members.alias("members"))
        .select(
            F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
                "tile"
            ),
            F.explode("members").alias("doc_id"),
        )
    )
