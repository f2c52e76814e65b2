"""Upsample or downsample sources so that their token shares match target weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmart.llm.rows import pack_rows, unpack_rows
from voxmart.operators.numbering import add_global_row_number
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get weight 0. Or a sequence,
            which is assigned cyclically to the sources in code point order, nulls last.
        budget: The token budget, as a multiple of the corpus's token count.
        max_repeats: The maximum sampling rate per source. A capped source's shortfall is redistributed
            to the others by weight; if all are capped, the mixture stays below its budget.
        seed: The random seed that selects which documents get an extra copy.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    documents: DataFrame, mixture: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Add each document's `size` and `copies`, and its source's `source_size`, `target` and `rate`.

    A document gets `floor(rate)` copies, plus one more with probability equal to the rate's fractional
    part. Sampling uses a hash of `doc_id` and the seed, so it is deterministic across reruns and task retries.

    All input rows and columns are preserved, except columns that the results overwrite. A null `source` is
    treated as its own source. Null and empty texts have size 0, and a source with only such texts has rate 0;
    long texts are not truncated. Duplicate rows are counted separately, and rows with the same id get the
    same random draw. Rows with a null id are sampled by a hash of their text.

    Args:
        size: A document's token count, such as a column from `count_tokens`. Defaults to its word count.
    """
    size = (
        word_count("text")
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )
    # A non-null join key that sorts like `source` with nulls last.
    source_key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias(
        "source_key"
    )
    sample_hash = F.xxhash64(
        F.lit(mixture.seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    packed = pack_rows(
        documents,
        source_key,
        size.alias("size"),
        (F.shiftrightunsigned(sample_hash, 11) / 2.0**53).alias("draw"),
    )

    rates = _compute_sampling_rates(
        packed.groupBy("source_key").agg(F.sum("size").alias("source_size")), mixture
    )
    with_rates = lookup(
        packed, rates.rows, "source_key", table_size=rates.size, spread_by=["draw"]
    )
    copies = F.expr("floor(rate) + IF(draw < rate - floor(rate), 1, 0)")
    return unpack_rows(
        with_rates,
        **{name: F.col(name) for name in ("size", "source_size", "target", "rate")},
        copies=copies,
    )


def mix_sources(
    documents: DataFrame, mixture: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Build the mixture by repeating each `plan_mix` row `copies` times, with a 1-based `copy_no`."""
    planned = pack_rows(plan_mix(documents, mixture, size), "copies").filter(
        "copies > 0"
    )
    return unpack_rows(
        planned.selectExpr("row", "explode(sequence(1, copies)) AS copy_no"),
        copy_no=F.col("copy_no"),
    )


def _compute_sampling_rates(
    source_sizes: DataFrame, mixture: MixtureConfig
) -> Checkpoint:
    """Compute each source's `target` and `rate`. Sources are not collected, as there may be one per website."""
    with ScratchSpace(source_sizes.sparkSession) as scratch:
        sources = scratch.save(
            _with_weights(scratch.save(source_sizes).rows, mixture.weights),
            tokens="sum(source_size)",
        )
        token_cap = F.col("source_size") * float(mixture.max_repeats)
        tokens_per_weight = _solve_tokens_per_weight(
            sources.rows, token_cap, mixture.budget * (sources.measures["tokens"] or 0)
        )
        return save(
            sources.rows.select(
                "source_key",
                "source_size",
                F.least(token_cap, F.col("weight") * tokens_per_weight).alias("target"),
            ).withColumn("rate", F.expr("coalesce(try_divide(target, source_size), 0)"))
        )


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit(["1" if name is None else f"0{name}" for name in weights])
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return source_sizes.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return add_global_row_number(source_sizes, ["source_key"], "rank").withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    )


def _solve_tokens_per_weight(
    sources: DataFrame, token_cap: Column, budget: float
) -> float:
    """Find the tokens per unit of weight that fill the budget, with each source limited to `token_cap`."""
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = token_cap < F.col("weight") * tokens_per_weight
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, token_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight, (budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped
