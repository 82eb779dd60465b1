"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

The mix consists of equal-sized blocks distributed evenly across shards. Blocks are apportioned in
proportion to each source's target, giving every source an integer quota of blocks per shard.

Each source's documents are then shuffled with the seed and concatenated into a circular sequence.
The seed also selects the source's starting block. Its quotas consume consecutive blocks from there,
wrapping around as needed, so no document is repeated until all have been used.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.types import StructType

from watchpost.functions.sql import literal, named_columns
from watchpost.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from watchpost.llm.documents import join_annotations, word_count
from watchpost.llm.steps import add_cumulative_position, store
from watchpost.sources.tables import create_local_df

# Maps source names, sorted by code point with nulls last, to their weights.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]

# The quota plan is computed on the driver and broadcast, so larger plans are rejected.
MAX_QUOTAS = 1_000_000

_MIN_BLOCKS = 200
_PLAN_SCHEMA = (
    "source string, source_size bigint, target double, source_start bigint, "
    "block_words bigint, blocks_before array<bigint>"
)


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    return lambda sources: [weights.get(source, default) for source in sources]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: [weight for _, weight in zip(sources, cycle(weights))]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a corpus mix.

    A total of ``budget`` times the corpus word count is allocated to sources by their ``weights``.
    No source is used more than ``max_epochs`` times. Blocks have ``block_words`` words, or fewer
    if needed to meet the smallest target to within about 0.5%.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 2
    shards: int = 8
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                "the budget must not be negative, and all counts must be positive"
            )


def _plan_sources(
    source_sizes: Mapping[str | None, int], config: MixConfig
) -> list[tuple]:
    """Compute the quota plan, with one ``_PLAN_SCHEMA`` row per source."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    word_counts = [source_sizes[source] for source in sources]
    weights = [Fraction(weight) for weight in config.weights(sources)]
    if len(weights) != len(sources) or min(weights, default=0) < 0:
        raise ValueError("every source needs a weight, and none may be negative")
    caps = [config.max_epochs * size for size in word_counts]
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(word_counts), weights, caps
    )

    min_target = min(filter(None, targets), default=0)
    block_size = max(1, min(config.block_words, min_target // _MIN_BLOCKS))
    total_blocks = round(sum(targets) / block_size)
    block_caps = [math.ceil(Fraction(cap, block_size)) for cap in caps]
    cumulative_blocks = [
        allocate_sainte_lague(
            targets, total_blocks * shard // config.shards, block_caps
        )
        for shard in range(config.shards + 1)
    ]
    starts = accumulate(word_counts, initial=0)
    return [
        (source, size, float(target), start, block_size, list(blocks_before))
        for source, size, target, start, blocks_before in zip(
            sources, word_counts, targets, starts, zip(*cumulative_blocks)
        )
    ]


class CorpusMix:
    """A weighted mix of ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    A document's size is its word count, or 0 for null text; documents with no words are never
    sampled. Null is treated as a separate source. Rows with a null id are dropped, duplicate rows
    count as one document, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, config: MixConfig) -> None:
        self._docs = docs.filter("doc_id IS NOT NULL")
        self._recipe = config
        doc_sizes = self._docs.select(
            *named_columns(
                doc_id="bigint(doc_id)",
                source="string(source)",
                size=word_count("text"),
            )
        )
        doc_sizes = store(doc_sizes.distinct(), "sizes")
        max_sources = MAX_QUOTAS // config.shards
        source_sizes = (
            doc_sizes.groupBy("source").sum("size").limit(max_sources + 1).collect()
        )
        if len(source_sizes) > max_sources:
            raise ValueError(
                f"{config.shards} shards allow at most {max_sources} sources"
            )
        plan = _plan_sources(dict(source_sizes), config)
        self._plan = create_local_df(
            docs.sparkSession, plan, StructType.fromDDL(_PLAN_SCHEMA)
        )

        with_sort_keys = doc_sizes.selectExpr(
            "*",
            "source IS NULL AS unnamed",
            f"xxhash64({literal(config.seed)}, doc_id) AS lot",
        )
        with_positions = add_cumulative_position(
            with_sort_keys, ["unnamed", "source", "lot", "doc_id"], "size"
        )
        with_positions = with_positions.withColumnRenamed("source", "own_source")
        with_plan = with_positions.join(
            broadcast(self._plan), expr("own_source <=> source")
        )
        source_blocks = "greatest(source_size DIV block_words, 1)"
        start_offset = f"block_words * pmod(xxhash64({literal(config.seed)}, source), {source_blocks})"
        consumed_words = (
            f"least(blocks * block_words, {config.max_epochs} * source_size)"
        )
        # ``laps`` holds the document's start offset in each pass over its source. Shard ``i``
        # covers the word offsets from ``cuts[i]`` up to, but not including, ``cuts[i + 1]``.
        self._placed = with_plan.selectExpr(
            "*",
            f"transform(blocks_before, blocks -> {start_offset} + {consumed_words}) AS cuts",
            f"transform(sequence(0, {config.max_epochs}), "
            "lap -> position - source_start + lap * source_size) AS laps",
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` of ``block_words`` words per ``source`` and ``shard``."""
        shard_expr = f"explode(sequence(0, {self._recipe.shards - 1})) AS shard"
        blocks_expr = "blocks_before[shard + 1] - blocks_before[shard] AS blocks"
        return self._plan.selectExpr("*", shard_expr).selectExpr(
            "source", "shard", blocks_expr, "block_words"
        )

    def spans(self) -> DataFrame:
        """Return the document spans that fill the quotas.

        Each row assigns ``length`` words of a document, beginning at ``start``, to a ``shard``.
        Documents are only split at the boundaries of a source's quota.
        """
        first_shard = "greatest(size(filter(cuts, cut -> cut <= begin)) - 1, 0)"
        last_shard = "greatest(size(filter(cuts, cut -> cut < begin + size)) - 1, 0)"
        start = "greatest(cuts[shard] - begin, 0)"
        return (
            self._placed.filter("size > 0")
            .selectExpr("*", "explode(laps) AS begin")
            .selectExpr("*", f"explode(sequence({first_shard}, {last_shard})) AS shard")
            .filter(f"shard < {self._recipe.shards}")
            .select(
                "doc_id",
                "source",
                "shard",
                *named_columns(
                    start=start,
                    length=f"least(get(cuts, shard + 1) - begin, size) - {start}",
                ),
            )
            .filter("length > 0")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words ``taken`` in spans."""
        overlap = "greatest(least(begin + size, array_max(cuts)) - greatest(begin, cuts[0]), 0)"
        taken_expr = (
            f"aggregate(laps, 0L, (words, begin) -> words + {overlap}) AS taken"
        )
        return self._placed.selectExpr(
            "doc_id", "size", "source_size", "target", taken_expr, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents with all input columns, one row per time sampled.

        A document split by its source's first or last block is included if its middle word is
        sampled.
        """
        is_sampled = (
            "begin -> begin + size DIV 2 BETWEEN cuts[0] AND array_max(cuts) - 1"
        )
        sample_counts = self._placed.selectExpr(
            "doc_id", f"size(filter(laps, {is_sampled})) AS uses"
        )
        doc_structs = self._docs.select("doc_id", struct("*").alias("doc"))
        return (
            join_annotations(
                doc_structs, store(sample_counts.filter("uses > 0"), "uses")
            )
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY doc_id ORDER BY uses) AS copy"
            )
            .filter("copy = 1")
            .selectExpr("inline(array_repeat(doc, uses))")
        )
