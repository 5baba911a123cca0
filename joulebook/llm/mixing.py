"""Mix sources to target weights by upsampling and downsampling whole documents, using only Spark SQL.

Documents are never shuffled by source: sizes are pre-aggregated per task, and rates come from a lookup join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import number_rows
from joulebook.operators.staging import stage


@dataclass(frozen=True)
class MixSettings:
    """Configuration of the target source mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. The token budget is ``budget_share`` times the corpus
    token count, and no source is repeated more than ``max_repeats`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.5
    max_repeats: float = 2.0
    token_pattern: str = r"[^\x20\x09-\x0D]+"
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget_share, self.max_repeats) < 0:
            raise ValueError(
                "A mix needs weights, and none of its settings may be negative"
            )


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), keep_unused: bool = False
) -> DataFrame:
    """Emit each document floor(rate) times, and once more with probability equal to the rate's fractional part.

    Adds ``size``, ``copy_no`` (from 1 to ``n_copies``) and the source's ``source_size``, ``target`` and ``rate``,
    replacing existing columns with those names. With ``keep_unused``, an unsampled document produces one row
    with a null ``copy_no``. Sampling uses a hash of the seed and ``doc_id`` (or the text, if the id is null),
    so it is deterministic across reruns and task retries. Duplicate rows each count and share the same hash.
    Null is treated as a regular source. A null text has size 0, and a source with no tokens is excluded.
    """
    docs_with_size = docs.drop("source_size", "target", "rate").withColumn(
        "size", _size(settings)
    )
    docs_with_rate = lookup_join(
        docs_with_size, compute_sampling_rates(docs_with_size, settings), ["source"]
    )
    doc_hash = F.xxhash64(
        F.lit(settings.seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    uniform_draw = F.shiftrightunsigned(doc_hash, 11) / float(2**53)
    sampled = docs_with_rate.withColumn(
        "n_copies", F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("long")
    )
    copy_numbers = F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))
    return sampled.withColumn(
        "copy_no",
        F.explode_outer(copy_numbers) if keep_unused else F.explode(copy_numbers),
    )


def compute_sampling_rates(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``rate`` from rows with ``source`` and ``size``."""
    source_sizes = stage(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = _with_weights(source_sizes, settings.weights).withColumn(
        "cap", F.col("source_size") * float(settings.max_repeats)
    )
    target = F.least(
        "cap", F.col("weight") * _tokens_per_weight(sources, settings.budget_share)
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        F.lit(float(settings.max_repeats)),
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _size(settings: MixSettings) -> Column:
    return F.coalesce(
        F.regexp_count("text", F.lit(settings.token_pattern)), F.lit(0)
    ).cast("long")


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return source_sizes.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = number_rows(
        source_sizes,
        [],
        [F.asc_nulls_last("source")],
        "place",
        largest_group=source_sizes.count(),
    )
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return stage(
        ranked.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
        )
    )


def _tokens_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Compute tokens per unit weight by water-filling: redistribute excess budget until no target exceeds its cap."""
    level = -math.inf
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("cap") <= F.col("weight") * level)
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0.0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return max(level, 0.0)
        level = next_level
