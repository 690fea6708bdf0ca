"""Mix data sources to target weights using Sainte-Laguë apportionment.

A mixture is a sequence of blocks with equal word counts. The quotient for block ``j`` of a source
is its target divided by ``2j + 1``, and blocks are allocated in descending quotient order. Every
prefix of the sequence is then itself a fair apportionment, so splitting it into shards gives each
shard whole-block quotas close to the weights, without accumulating rounding error.

Each source fills its blocks from its documents in a seeded order, starting a new epoch when they
run out. Its last block is truncated to its target, so even the smallest source gets its share.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import text_or_empty, word_count
from wickline.operators.joins import skew_join
from wickline.operators.ranking import with_range_partition_ids, with_position
from wickline.session import checkpoint_to_parquet

_MIN_BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``sources`` has each source's ``rank``, ``source_size``, ``weight`` and ``target``. ``blocks``
    maps each ``rank`` and ``block`` number to a ``shard``. ``documents`` has one row per input
    row, with its word count (``size``), its word offset within its source (``before``), and the
    number of words sampled from it (``taken``).
    """

    sources: DataFrame
    blocks: DataFrame
    documents: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        counts = self.blocks.groupBy("shard", "rank").agg(F.count("*").alias("blocks"))
        return counts.join(self.sources, "rank").select("shard", "source", "blocks")

    def excerpts(self) -> DataFrame:
        """Return the document spans in each block, with ``start`` and ``length`` in words."""
        doc_epochs = self.documents.where("taken > 0").selectExpr(
            "*", "explode(sequence(0, (taken - 1) DIV size)) AS epoch"
        )
        doc_epochs = doc_epochs.selectExpr(
            "*",
            "epoch * source_size + before AS low",
            "low + least(size, taken - epoch * size) AS high",
        )
        block_words = self.block_words
        doc_blocks = doc_epochs.selectExpr(
            "*",
            f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words})) AS block",
        )
        return doc_blocks.join(self.blocks, ["rank", "block"]).selectExpr(
            "shard",
            "source",
            "block",
            "doc_id",
            "epoch",
            f"greatest(block * {block_words} - low, 0) AS start",
            f"least((block + 1) * {block_words}, high) - low - start AS length",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, repeated as often as the plan specifies.

        Texts are never truncated: one that straddles the end of a source's last block is included
        if at least half of it is sampled. Rows with the same id, source and text split their
        repeat count evenly.
        """
        n_repeats = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        plan = (
            self.documents.groupBy("identity")
            .agg(n_repeats.alias("times"))
            .where("times > 0")
        )
        keyed = documents.select(
            _document_hash().alias("identity"), F.struct("*").alias("row")
        )
        repeats = F.explode(F.sequence(F.lit(1), "times"))
        return (
            skew_join(keyed, plan, ["identity"], "inner")
            .select("row", repeats)
            .select("row.*")
        )


def plan_mixture(
    documents: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture by ``source``, sized at ``total_share`` times the corpus word count.

    ``weight_fn`` maps a source and its rank (zero-based, by code point, nulls last) to its weight.
    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed by
    weight, and is dropped only if every source is capped. The block size is reduced below
    ``block_words`` if an average source would get fewer than 500 blocks. Regardless of block size,
    each source meets its target to within one word.

    A null source is treated as its own source, and a null weight as 0. Null and empty texts have
    size 0 and are never sampled. Every row is counted, regardless of its id. The plan depends only
    on the rows and the seed, not on row order or partitioning. Other columns are ignored.
    """
    source = F.col("source").cast("string")
    doc_sizes = documents.select(
        "doc_id",
        source,
        # Use a non-null key so joins and sorts need no null handling.
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("key"),
        _document_hash().alias("identity"),
        word_count(text_or_empty()).alias("size"),
    )
    doc_sizes = checkpoint_to_parquet(doc_sizes).withColumn(
        "draw", F.xxhash64(F.lit(seed), "identity")
    )
    ordered = with_range_partition_ids(doc_sizes, ["key", "draw"])
    partitions = ordered.groupBy("key", "source", "piece").agg(
        F.sum("size").alias("piece_size")
    )

    sources = partitions.groupBy("key", "source").agg(
        F.sum("piece_size").alias("source_size")
    )
    sources = with_position(sources, [], ["key"]).withColumnRenamed("position", "rank")
    weights = F.greatest(
        weight_fn(F.col("source"), F.col("rank")).cast("double"), F.lit(0.0)
    )
    sources = checkpoint_to_parquet(
        sources.drop("group_size").withColumn("weight", weights)
    )
    sources = _with_targets(sources, total_share, max_epochs)

    n_sources, total_words = sources.agg(
        F.count("*"), F.coalesce(F.sum("target"), F.lit(0))
    ).first()
    total_words = round(total_words)
    block_words = max(
        min(block_words, total_words // max(n_sources * _MIN_BLOCKS_PER_SOURCE, 1)), 1
    )
    quotas = checkpoint_to_parquet(
        _with_quotas(sources.drop("source"), total_words, max_epochs)
    )
    n_blocks = F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    seats = allocate_sainte_lague(
        quotas, "target", quotas.agg(F.sum(n_blocks)).first()[0] or 0, n_blocks
    )
    blocks = seats.selectExpr(
        "rank", "seat AS block", f"position DIV {blocks_per_shard} AS shard"
    )
    return Mixture(
        sources.drop("key"),
        blocks,
        _fill_quotas(ordered, partitions, quotas),
        block_words,
    )


def allocate_sainte_lague(
    parties: DataFrame, votes_col: str, n_seats: int, max_seats: Column | None = None
) -> DataFrame:
    """Allocate seats by the Sainte-Laguë method, with at most ``max_seats`` per party.

    Returns one row per seat: the party's ``rank``, its zero-based ``seat`` number, and the seat's
    zero-based ``position`` in the allocation order. Ties go to the lower rank.
    """
    if max_seats is None:
        n_parties, total_votes = parties.agg(F.count("*"), F.sum(votes_col)).first()
        # Rounding error is at most half a seat per party, which bounds each party's seat count.
        max_seats = (
            F.floor(
                F.col(votes_col) * (n_seats + n_parties / 2) / (total_votes or 1) + 0.5
            )
            + 1
        )
    parties = parties.where(max_seats > 0).withColumn("most", max_seats - 1)
    last_seat = F.col("most")
    candidates = parties.where(F.col(votes_col) > 0).select(
        "rank",
        votes_col,
        last_seat,
        F.explode(F.sequence(F.lit(0), F.floor(last_seat / 2**16))).alias("lot"),
    )
    # Explode in chunks to avoid skew from one task generating all of a large party's seats.
    chunk_start = F.col("lot") * 2**16
    candidates = candidates.repartition("rank", "lot").withColumn(
        "seat",
        F.explode(F.sequence(chunk_start, F.least(chunk_start + 2**16 - 1, last_seat))),
    )
    candidates = candidates.select(
        "rank", "seat", (F.col(votes_col) / (2 * F.col("seat") + 1)).alias("quotient")
    )
    ranked = with_position(candidates, [], [F.desc("quotient"), "rank"])
    return ranked.where(F.col("position") < n_seats).select("rank", "seat", "position")


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add targets by water-filling: scale up the weights until uncapped sources absorb the rest."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < weight * scale
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        remaining_words = total_share * total_size - max_epochs * (capped_size or 0)
        scale = max(scale, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _with_quotas(sources: DataFrame, total_words: int, max_epochs: float) -> DataFrame:
    """Round targets to integer quotas summing to ``total_words`` (largest remainder method)."""
    base_quota = F.floor("target")
    shortfall = total_words - (sources.agg(F.sum(base_quota)).first()[0] or 0)
    can_round_up = base_quota + 1 <= F.col("source_size") * float(max_epochs)
    remainder = F.when(can_round_up, F.col("target") - base_quota).otherwise(0.0)
    ranked = with_position(
        sources.withColumn("remainder", remainder), [], [F.desc("remainder"), "rank"]
    )
    rounds_up = (F.col("position") < shortfall) & (F.col("remainder") > 0)
    return ranked.select(
        *sources.columns, (base_quota + rounds_up.cast("long")).alias("quota")
    )


def _fill_quotas(
    ordered: DataFrame, partitions: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Select each source's first ``quota`` words, computing running totals per range partition."""
    source_window = Window.partitionBy("key").orderBy("piece")
    partitions = partitions.select(
        "key",
        "piece",
        (F.sum("piece_size").over(source_window) - F.col("piece_size")).alias("offset"),
    )
    partition_window = Window.partitionBy("key", "piece").orderBy("serial")
    documents = ordered.join(
        partitions.join(quotas, "key"), ["key", "piece"]
    ).withColumn(
        "before", F.col("offset") + F.sum("size").over(partition_window) - F.col("size")
    )
    sampled_words = F.expr("""IF(size = 0, 0, quota DIV source_size * size
                           + least(size, greatest(quota % source_size - before, 0)))""")
    output_cols = (
        "doc_id",
        "source",
        "rank",
        "identity",
        "size",
        "source_size",
        "target",
        "before",
    )
    return documents.select(*output_cols, sampled_words.alias("taken"))
