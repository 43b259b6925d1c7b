"""Temperature sampling: split a token budget across sources in proportion to a power of their sizes.

An exponent of 1 keeps the natural proportions, and 0 weights all sources uniformly. Lowering it increases
both the mixture's entropy and the number of epochs over the smallest source, so either target can be
found by bisection.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.corpus import hint_hash_join_if_small
from hearthline.operators.keys import lookup_join, salted_lookup_join
from hearthline.operators.ordering import with_preceding_sum
from hearthline.sources.scratch import materialize

BISECTION_STEPS = 50

# Sort keys that define the sampling order within each source.
QUEUE_ORDER = ["epoch", "turn", "block", "doc_id"]


class MixtureConfig(NamedTuple):
    """Configuration for sampling a data mixture.

    ``budget_share``: token budget as a multiple of the corpus size, capped at ``max_epochs``.
    ``target_entropy``: minimum entropy of the source weights, as a fraction of the uniform entropy.
    ``max_epochs``: maximum number of passes over a source. Takes precedence over ``target_entropy``.
    ``block_tokens``: average number of tokens per shuffled block of documents.
    """

    budget_share: float = 0.8
    target_entropy: float = 0.99
    max_epochs: float = 4.0
    block_tokens: int = 16_384
    seed: int = 0


class Temperature(NamedTuple):
    """Sampling parameters. A source with n tokens gets the fraction ``n ** exponent / normaliser`` of ``budget``."""

    exponent: float
    normaliser: float
    budget: float


def solve_temperature(
    sizes: np.ndarray, source_counts: np.ndarray, config: MixtureConfig
) -> Temperature:
    """Find the exponent closest to 1 that satisfies ``config``, given ``source_counts[i]`` sources of ``sizes[i]`` tokens."""
    if not len(sizes):
        return Temperature(1.0, 1.0, 0.0)
    budget = min(config.budget_share, config.max_epochs) * float(sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(
            weights * np.log(weights)
        ) @ source_counts >= config.target_entropy * np.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= config.max_epochs

    target_exponent = _bisect(meets_entropy_target, safe=0.0, goal=1.0)
    exponent = _bisect(is_within_epoch_limit, safe=1.0, goal=target_exponent)
    return Temperature(exponent, float(sizes**exponent @ source_counts), budget)


def _bisect(predicate: Callable[[float], bool], safe: float, goal: float) -> float:
    """Find the value closest to ``goal`` that satisfies ``predicate``, which must be true at ``safe``."""
    if predicate(goal):
        return goal
    for _ in range(BISECTION_STEPS):
        midpoint = (safe + goal) / 2
        safe, goal = (midpoint, goal) if predicate(midpoint) else (safe, midpoint)
    return safe


def compute_source_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``tokens``, ``weight`` and ``budget`` from rows of ``source`` and ``n_tokens``."""
    totals = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    # Safe to collect: there are at most sqrt(2 * total tokens) distinct sizes, regardless of the number of sources.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    temperature = solve_temperature(
        histogram["tokens"].to_numpy().astype(float),
        histogram["count"].to_numpy(),
        config,
    )
    weight = F.pow("tokens", temperature.exponent) / temperature.normaliser
    budget = least(
        F.round(weight * temperature.budget).cast("bigint"),
        floor(col("tokens") * config.max_epochs),
    )
    return totals.withColumns(
        {"exponent": lit(temperature.exponent), "weight": weight, "budget": budget}
    )


def draw_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Return one row per sampled occurrence of a document. Sort by ``position`` to get the training order.

    Each source's documents are hashed into blocks, which are reshuffled every ``epoch`` (zero-based) until the
    source's budget is exhausted. In the last epoch, a document that exceeds the remaining budget is skipped,
    and later documents that still fit are sampled and flagged ``fills_gap``. A source therefore never exceeds
    its budget, and any shortfall is smaller than every document it skipped. ``position`` ranges from 0 to
    about 1 within each source, so sources are interleaved evenly.

    Tokens are counted as words unless ``tokens`` names a token count column. Null texts and counts are treated
    as zero tokens. Zero-token documents never fill a gap, and zero-token sources are not sampled. Null is a
    valid source. Rows with the same id and source (null-safe) form one document. Empty input returns no rows.
    """
    token_count = col(tokens) if tokens else regexp_count("text", lit(r"\S+"))
    row_sizes = docs.select(
        "doc_id",
        "source",
        greatest(token_count, lit(0)).cast("bigint").alias("n_tokens"),
    )
    doc_sizes = materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    with_budgets = salted_lookup_join(
        doc_sizes,
        compute_source_budgets(doc_sizes, config),
        ["source"],
        "doc_id",
        "inner",
        nulls_match=True,
    )

    seed = lit(config.seed)
    doc_epochs = materialize(
        with_budgets.where("budget > 0")
        .withColumn(
            "block",
            pmod(xxhash64(seed, "doc_id"), ceil(col("tokens") / config.block_tokens)),
        )
        .withColumn("epoch", expr("explode(sequence(0, int((budget - 1) DIV tokens)))"))
        .withColumn("turn", xxhash64(seed, "source", "epoch", "block"))
        .withColumn("fills_gap", lit(False))
    )
    queued_docs = materialize(
        with_preceding_sum(
            doc_epochs, ["source"], QUEUE_ORDER, col("n_tokens"), "spent"
        )
    )
    sampled = queued_docs.where("spent + n_tokens <= budget").unionByName(
        _fill_remaining_budget(queued_docs)
    )
    position = (
        (col("epoch") + col("turn") / 2.0**64 + 0.5) * col("tokens") / col("budget")
    )
    # Gap-filling documents come from much later in the sampling order, so position them by token offset.
    position = when(col("fills_gap"), col("spent") / col("budget")).otherwise(position)
    output_columns = [
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "weight",
        "exponent",
        "fills_gap",
    ]
    return sampled.select(*output_columns, position.alias("position"))


def _fill_remaining_budget(queued_docs: DataFrame) -> DataFrame:
    """Greedily fill each source's remaining budget with documents after the first one that did not fit.

    The remaining budget is smaller than that document, and for each document size only as many candidates as
    fit in it are kept. Each group's size is therefore bounded by one document's length, not by the source size.
    """
    gaps = queued_docs.where(
        "budget BETWEEN spent AND spent + n_tokens - 1"
    ).selectExpr("source", "budget - spent gap")
    over_budget = queued_docs.where("spent > budget AND n_tokens > 0")
    eligible = salted_lookup_join(
        over_budget, gaps, ["source"], "doc_id", "inner", nulls_match=True
    ).where("n_tokens <= gap")
    with_size_totals = with_preceding_sum(
        eligible, ["source", "n_tokens"], QUEUE_ORDER, col("n_tokens"), "of_its_size"
    )

    def fill_greedily(candidates: pa.Table) -> pa.Table:
        ordered = candidates.sort_by("spent")
        remaining = ordered["gap"][0].as_py()
        budget = ordered["budget"][0].as_py()
        selected = {}
        for index, n_tokens in enumerate(ordered["n_tokens"].to_pylist()):
            if n_tokens <= remaining:
                selected[index], remaining = budget - remaining, remaining - n_tokens
        indices, token_offsets = np.array([[*selected], [*selected.values()]])
        return (
            ordered.take(indices)
            .drop_columns("spent")
            .append_column("spent", pa.array(token_offsets))
        )

    filler_docs = (
        with_size_totals.where("of_its_size + n_tokens <= gap")
        .groupBy("source")
        .applyInArrow(fill_greedily, with_size_totals.schema)
    )
    return filler_docs.withColumn("fills_gap", lit(True)).select(*queued_docs.columns)


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` once for every time ``draw_mixture`` samples it."""
    join_keys = ["doc_id", "source"]
    sample_counts = materialize(
        draw_mixture(docs, config, tokens).groupBy(*join_keys).count()
    )
    keyed_docs = docs.select(*join_keys, struct("*").alias("row"))
    matched = lookup_join(
        keyed_docs,
        hint_hash_join_if_small(sample_counts),
        join_keys,
        "inner",
        nulls_match=True,
    )
    return matched.select("row", explode(sequence(lit(1), "count"))).select("row.*")
