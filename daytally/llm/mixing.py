"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a token budget, which is first filled with complete epochs of the source. The
remainder is a weighted sample without replacement: each document gets an exponentially distributed
key divided by its quality weight, the source is sorted by key, and documents are selected while
their cumulative size fits the budget.

Only sources, sizes and keys are sorted. This yields one cutoff key per source, which is then
applied to the documents without sorting them.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daytally.frames import create_literal_df, materialize_to_storage
from daytally.functions.cells import named
from daytally.llm.batches import map_texts
from daytally.llm.columns import (
    make_struct,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from daytally.llm.prefix_sums import with_prefix_sum

_MIN_QUALITY = 1e-9
_RANDOM_BITS = 52
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_METRICS_TYPE = pa.struct({"size": pa.int64(), "quality": pa.float64()})


@dataclass(frozen=True)
class MixConfig:
    """Source weights, token budget and input columns for a data mix.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    instead assigned round-robin to all sources, in code point order with nulls last.

    The budget is `budget_share` times the total document size. Each source is capped at
    `max_epochs` times its own size, and any excess is redistributed to the others by weight.

    Sizes come from `size_col` and default to word counts. Quality weights come from `quality_col`
    and default to a heuristic that increases with lexical diversity and the fraction of letters.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"
    size_col: str | None = None
    quality_col: str | None = None

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Weights must be finite, not negative and not all zero")
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The budget must not be negative, and one epoch must be allowed"
            )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add `size`, the `source_size` and `target` of the row's source, `copies` and `taken`.

    `taken` is `copies` times `size`. A source's total is within half a document of its target.
    The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and get no copies, and
    long texts are never truncated. A null or negative size becomes 0, and a null or negative
    quality becomes the minimum. Rows with the same id, text and quality share a sampling key, so
    they are selected or dropped together. Empty input produces empty output.
    """
    plan_df, result_col = _compute_sampling_plan(docs, config)
    return with_struct_fields(plan_df, col(result_col)).drop(result_col)


def resample(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with each row repeated `copies` times (see `mix_sources`)."""
    plan_df, result_col = _compute_sampling_plan(docs, config)
    copies = explode(array_repeat(lit(True), col(result_col)["copies"]))
    return plan_df.withColumn(result_col, copies).drop(result_col)


def _compute_sampling_plan(docs: DataFrame, config: MixConfig) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of sampling results, and that column's name."""
    source_name = named(config.source_col).cast("string")
    # Wrap the source in a struct so that null sorts last and the join key is null-safe.
    source = make_struct(unnamed=source_name.isNull(), name=source_name)
    size_and_key = _size_and_sampling_key(config)
    keys_df = materialize_to_storage(
        docs.select(source.alias("source"), inline(array(size_and_key))), "draws"
    )
    quotas_df = _with_cutoff_keys(_compute_source_targets(keys_df, config), keys_df)

    sampling_col = unique_column_name(docs, "draw")
    quota_col = unique_column_name(docs, "quota")
    sampling = col(sampling_col)
    quota = col(quota_col)
    # The quotas are materialized, so Spark knows their size and broadcasts them only if small.
    joined_df = with_struct_fields(
        docs, make_struct(**{sampling_col: size_and_key})
    ).join(
        quotas_df.select(struct("*").alias(quota_col)),
        source == quota["source"],
        "left",
    )
    extra_copy = when(sampling["key"] <= quota["last_key"], 1).otherwise(0)
    copies = when(sampling["size"] > 0, quota["epochs"] + extra_copy).otherwise(0)
    result = make_struct(
        size=sampling["size"],
        source_size=quota["source_size"],
        target=quota["target"],
        copies=copies,
        taken=copies * sampling["size"],
    )
    return joined_df.withColumn(sampling_col, result).drop(quota_col), sampling_col


def _size_and_sampling_key(config: MixConfig) -> Column:
    """Return a document's `size` and sampling `key`, an exponential variate divided by quality."""
    text = text_or_empty(config.text_col)
    metrics = map_texts(
        lambda texts: list(map(_size_and_quality, texts)), text, _METRICS_TYPE
    )
    size = named(config.size_col) if config.size_col else metrics["size"]
    quality = (
        named(config.quality_col).cast("double")
        if config.quality_col
        else metrics["quality"]
    )
    doc_hash = xxhash64(lit(config.seed), named(config.id_col), text)
    uniform = (shiftrightunsigned(doc_hash, 64 - _RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
    return make_struct(
        size=greatest(size.cast("long"), lit(0)),
        key=-log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY)),
    )


def _size_and_quality(text: str) -> tuple[int, float]:
    encoded = text.encode()
    if not (words := encoded.split()):
        return 0, 0.0
    unique_word_ratio = len(set(words)) / len(words)
    clean_byte_ratio = len(encoded.translate(None, _PUNCTUATION_AND_DIGITS)) / len(
        encoded
    )
    return len(words), math.sqrt(unique_word_ratio) * clean_byte_ratio**4


def _compute_source_targets(keys_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `source_size`, `target`, full `epochs` and remainder to sample (`rest`)."""
    sizes_df = materialize_to_storage(
        keys_df.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    sources_df = materialize_to_storage(
        _with_weights(sizes_df, config.weights), "weights"
    )
    size = col("source_size")
    token_cap = (size * config.max_epochs).cast("double")
    target = least(
        token_cap,
        col("weight") * _tokens_per_weight(sources_df, token_cap, config.budget_share),
    )
    epochs = coalesce(floor(try_divide(target, size)).cast("int"), lit(0))
    return sources_df.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = ((name, float(weight)) for name, weight in weights.items())
        weights_df = create_literal_df(
            sources_df.sparkSession, weight_rows, "name STRING, weight DOUBLE"
        )
        enriched_df = sources_df.join(
            weights_df, col("source.name").eqNullSafe(weights_df["name"]), "left"
        )
        weight = coalesce("weight", lit(0.0))
    else:
        enriched_df = with_prefix_sum(
            sources_df.withColumn("one", lit(1)), [], "source", "one"
        )
        weight = get(
            lit(list(map(float, weights))),
            (enriched_df.before % len(weights)).cast("int"),
        )
    return enriched_df.select(*sources_df.columns, weight.alias("weight"))


def _tokens_per_weight(
    sources_df: DataFrame, token_cap: Column, budget_share: float
) -> float:
    """Compute tokens per unit weight, redistributing capped sources' excess until convergence."""
    rate = 0.0
    while True:
        is_capped = token_cap <= col("weight") * rate
        remaining_budget, uncapped_weight = sources_df.agg(
            F.sum("source_size") * budget_share
            - F.sum(when(is_capped, token_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= rate:
            return rate
        rate = remaining_budget / uncapped_weight


def _with_cutoff_keys(targets_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add `last_key`, the key of the last document that brings its source closer to the target."""
    key_sizes_df = (
        keys_df.filter("size > 0")
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_df = with_prefix_sum(key_sizes_df, ["source"], "key", "size")
    selected_df = cumulative_df.join(targets_df, "source").filter(
        "before + size / 2 < rest"
    )
    cutoffs_df = selected_df.groupBy("source").agg(F.max("key").alias("last_key"))
    return materialize_to_storage(
        targets_df.join(cutoffs_df, "source", "left"), "quotas"
    )
