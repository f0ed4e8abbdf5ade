"""Mixes sources to target weights and splits the mix into shuffled shards. No Python runs on the executors.

1. Each source's documents are concatenated in random order, once per epoch, up to the source's target size.
   That stream is split into blocks of equal word count. The number of blocks is the source's exact quota.
2. A binary tree divides the quotas among the shards. Each node assigns a multivariate hypergeometric sample to its
   left child, which reproduces the distribution of a global shuffle of all blocks using only counts.
3. Each shard takes its own range of every source's permuted blocks, and shuffles their documents locally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from reelgate.llm.hypergeometric import multivariate_hypergeometric
from reelgate.llm.tables import (
    WORD_PATTERN,
    join_results,
    document_key,
    let,
    materialise,
    text_or_empty,
    with_prefix_sum,
)

# Multiplying by a prime larger than any quota permutes the block indices modulo that quota.
_PRIME = 2**61 - 1
_LEVELS_PER_SHUFFLE = 5


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources. Sizes are in words.

    ``weights``: a mapping of source to weight, where unlisted sources default to 0; or a sequence that is cycled
    over the sources in code point order, nulls last.
    ``budget``: the size of the mix as a multiple of the corpus size.
    ``max_epochs``: how many times a document may be sampled. A capped source's shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0:
            raise ValueError(
                "weights are needed, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``documents``, stored as metadata tables without the text.

    ``sizes`` has each document's ``key``, ``source`` and ``size``. ``sources`` has the ``source_size`` and ``target``
    of each ``source``. ``draws`` has one row per sample, with ``key``, ``epoch``, ``shard`` and ``shuffle_key``.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def rows(self) -> DataFrame:
        """Return one document row per sample, partitioned by shard and sorted by shuffle key within each shard."""

        def get_sample_columns(sample: Column) -> dict[str, Column]:
            return {name: sample[name] for name in ("epoch", "shard", "shuffle_key")}

        sampled = join_results(
            self.documents,
            _document_source_key(),
            self.draws,
            get_sample_columns,
            "inner",
            once=True,
        )
        return sampled.repartition("shard").sortWithinPartitions("shard", "shuffle_key")

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and target, sampled word count (``taken``) and ``shards``."""
        shards = self.draws.groupBy("key").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        document_usage = _join_sources(self.sizes, self.sources).join(
            shards, "key", "left"
        )
        return document_usage.withColumn(
            "shards", coalesce("shards", array())
        ).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) as taken",
            "source",
            "shards",
        )


def mix_sources(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic mix plan for ``documents`` (``doc_id``, ``text``, ``source``).

    Documents are sampled whole, so a source misses its target by at most half a document. Within a source, no
    document repeats until all have been sampled once. A null source is treated as a separate source. A document with
    null or blank text has size 0 and is never sampled. Rows are deduplicated on id, source and text; other rows
    with the same or a null id are distinct documents. Additional columns are preserved.
    Only the sources table, which has one row per source, is sorted in a single task.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = materialise(
        documents.select(
            _document_source_key().alias("key"),
            _source_column().alias("source"),
            word_count.alias("size"),
        ).distinct()
    )
    sources = materialise(_compute_target_sizes(sizes, config))
    slots = materialise(_assign_slots_to_shards(sources, config))
    samples = _sample_into_slots(sizes, sources, config).join(
        slots, ["source_no", "slot"]
    )
    shuffle_key = xxhash64(lit(config.seed), "shard", "key", "epoch").alias(
        "shuffle_key"
    )
    return MixPlan(
        documents,
        sizes,
        sources,
        materialise(samples.select("key", "epoch", "shard", shuffle_key)),
    )


def _source_column() -> Column:
    return col("source").cast("string")


def _document_source_key() -> Column:
    return document_key(_source_column())


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    return sizes.join(
        sources.withColumnRenamed("source", "named"), expr("source <=> named")
    ).drop("named")


def _compute_target_sizes(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by water-filling: targets are proportional to weight and capped at each source's capacity.

    Each source's candidate level assumes only those with less capacity per weight are capped; the maximum is correct.
    """
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(_source_column().eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(value) for value in config.weights])[
            col("source_no") % len(config.weights)
        ]
    capacity = col("source_size") * config.max_epochs
    all_sources = Window.partitionBy()
    by_capacity = Window.orderBy(
        try_divide(capacity, col("weight")).asc_nulls_last(), "source_no"
    )
    remaining_budget = config.budget * F.sum("source_size").over(all_sources) - (
        F.sum(capacity).over(by_capacity) - capacity
    )
    remaining_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(by_capacity)
        + col("weight")
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", weight)
        .withColumn(
            "level",
            when(col("weight") > 0, try_divide(remaining_budget, remaining_weight)),
        )
        .withColumn(
            "target",
            least(
                capacity,
                col("weight") * coalesce(F.max("level").over(all_sources), lit(0)),
            ),
        )
        .select("source", "source_no", "source_size", "target")
        .withColumn("quota", ceil(col("target") / config.block_words))
    )


def _sample_into_slots(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each (document, epoch) whose midpoint is within the target, with its permuted block index as ``slot``."""
    bucket_bits = max(1, sizes.count().bit_length() // 2)
    stream = _join_sources(sizes.filter("size > 0"), sources).withColumn(
        "lot", xxhash64(lit(config.seed), "key")
    )
    stream = with_prefix_sum(
        stream,
        "size",
        ["source_no"],
        ["lot", "key"],
        shiftright("lot", 64 - bucket_bits),
    )
    block = expr(f"position div {config.block_words}").cast("decimal(18, 0)")
    slot = pmod(block * _PRIME + xxhash64(lit(config.seed), "source_no"), col("quota"))
    return (
        stream.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .withColumn("position", expr("epoch * source_size + before"))
        .filter("position + size / 2 <= target")
        .select("key", "epoch", "source_no", slot.cast("long").alias("slot"))
    )


def _assign_slots_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign every ``slot`` of every source to a ``shard``. Shard sizes differ by at most one block.

    Each tree node covers ``shards`` shards starting at ``shard``. Its ``blocks`` are stored as per-source slot ranges.
    """
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, -(-n_blocks // config.shard_blocks))
    ranges = sort_array(
        collect_list(expr("struct(source_no, 0L as first, quota as count)"))
    )
    nodes = sources.filter("quota > 0").agg(ranges.alias("ranges"))
    nodes = nodes.selectExpr(
        "0 as shard", f"{n_shards} as shards", f"{n_blocks}L as blocks", "ranges"
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                sources.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = nodes.select(inline(_split_shard_node(config.seed))).filter(
            "shards > 0"
        )
    leaves = nodes.select("shard", inline("ranges"))
    return leaves.selectExpr(
        "shard", "source_no", "explode(sequence(first, first + count - 1)) as slot"
    )


def _split_shard_node(seed: int) -> Column:
    first_shard, n_shards, n_blocks, ranges = map(
        col, ("shard", "shards", "blocks", "ranges")
    )
    n_left_shards = shiftright(n_shards, 1)
    n_left_blocks = n_left_shards * expr("blocks div shards") + least(
        n_left_shards, n_blocks % n_shards
    )

    def build_node(
        first_shard: Column, n_shards: Column, n_blocks: Column, ranges: Column
    ) -> Column:
        non_empty = F.filter(ranges, lambda slot_range: slot_range["count"] > 0)
        return struct(
            first_shard.alias("shard"),
            n_shards.alias("shards"),
            n_blocks.alias("blocks"),
            non_empty.alias("ranges"),
        )

    def take_slots(slot_range: Column, count: Column) -> Column:
        return slot_range.withField("count", count)

    def skip_slots(slot_range: Column, count: Column) -> Column:
        return slot_range.withField("first", slot_range["first"] + count).withField(
            "count", slot_range["count"] - count
        )

    return let(
        multivariate_hypergeometric(
            ranges["count"],
            n_blocks,
            n_left_blocks,
            xxhash64(lit(seed), first_shard, n_shards),
        ),
        lambda left_counts: array(
            build_node(
                first_shard,
                n_left_shards,
                n_left_blocks,
                zip_with(ranges, left_counts, take_slots),
            ),
            build_node(
                first_shard + n_left_shards,
                n_shards - n_left_shards,
                n_blocks - n_left_blocks,
                zip_with(ranges, left_counts, skip_slots),
            ),
        ),
    )
