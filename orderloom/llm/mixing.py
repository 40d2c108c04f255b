"""Resample the sources of a corpus to match target weights.

Each source is assigned a size budget, which is first filled with as many full epochs as fit. The
remainder is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each document
gets an exponentially distributed sampling key divided by its quality, and documents are selected
in key order until their cumulative size fills the remaining budget.

Everything uses the DataFrame API. The running total is range-partitioned across all sources, so a
source is never forced into a single task, and sources are never collected to the driver. It uses
only sizes and keys; the texts are replicated or dropped afterwards in their existing partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    stored,
    hash_to_uniform,
    text_or_empty,
)
from orderloom.operators.scan import running_total, scan_groups
from orderloom.operators.skew import join_skewed

# Null, negative and NaN quality scores are clamped to this, so those documents are sampled last.
MIN_QUALITY = 1e-9

# Broadcast threshold for the per-source cutoffs, enough for about 300,000 host names.
MAX_BROADCAST_BYTES = 2**25
_BYTES_PER_CUTOFF = 96


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def prose_quality() -> Column:
    """Return a quality score that is 1 for plain prose and halves per 5% of markup symbols."""
    n_symbols = F.regexp_count(text_or_empty(), F.lit(r"[#*$%&|<>]"))
    return F.pow(0.5, 20 * n_symbols / F.greatest(F.length(text_or_empty()), F.lit(1)))


def measure_documents(docs: DataFrame, size: Column, quality: Column) -> DataFrame:
    """Return the metrics needed for mixing: ``doc_id``, ``source``, ``size`` and ``quality``.

    Null or negative sizes are treated as 0. Rows are deduplicated by ID and rows with a null ID
    are dropped; see ``deduplicate_by_doc_id``.
    """
    return deduplicate_by_doc_id(
        stored(docs.select(*_measure_columns(size, quality)), "sizes")
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.isnull("source").alias("is_null"), "source").distinct()
    with_ones = sources.withColumn("one", F.lit(1))
    numbered = scan_groups(
        with_ones, [], ["is_null", "source"], {"number": running_total("one")}
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def compute_source_targets(
    doc_metrics: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source`` from ``measure_documents`` output.

    A budget of ``fraction`` times the corpus size is allocated by weight. Each target is capped at
    ``max_epochs`` times its source size, and the excess is redistributed by weight. Null is
    treated as a regular source. Sources without a positive weight get a target of 0.
    """
    source_sizes = doc_metrics.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes_and_weights = source_sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0))
    sources = stored(
        sizes_and_weights.groupBy("source")
        .agg(F.max("source_size").alias("source_size"), weight.alias("weight"))
        .filter("source_size IS NOT NULL"),
        "sources",
    )
    cap = max_epochs * F.col("source_size")
    target = F.least(
        cap, _solve_size_per_weight(sources, cap, fraction) * F.col("weight")
    )
    return sources.select("source", "source_size", target.alias("target"))


def sample_mixture(
    doc_metrics: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mixture.

    Takes the outputs of ``measure_documents`` and ``compute_source_targets``. The result also has
    ``doc_id``, ``source``, ``size``, the sampling key ``draw``, ``source_size`` and ``target``.

    Documents are never split. The one that crosses the budget is included if at least half of it
    fits, so each source is within half a document of its target. Sampling is deterministic across
    reruns and retries: keys are hashed from the ID and seed, and ties are broken by ID. Empty
    input produces empty output.
    """
    join_key = _source_key()
    source_ends = scan_groups(
        targets, [], ["source"], {"source_end": running_total("source_size")}
    )
    keyed = doc_metrics.withColumns({"key": join_key, "draw": _sampling_key(seed)})
    with_targets = join_skewed(
        keyed, source_ends.withColumn("key", join_key).drop("source"), ["key"]
    ).drop("key")
    with_totals = scan_groups(
        with_targets, [], ["source", "draw", "doc_id"], {"end": running_total("size")}
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    midpoint = F.expr("end - (source_end - source_size) - size / 2")
    copies = full_epochs + (
        (remaining_budget > 0) & (midpoint <= remaining_budget)
    ).cast("long")
    columns = "doc_id", "source", "size", "draw", "source_size", "target"
    return with_totals.select(*columns, copies.alias("copies"))


def apply_mixture(
    docs: DataFrame, mixture: DataFrame, size: Column, quality: Column, seed: int = 0
) -> DataFrame:
    """Each document with all its columns, as often as the result of ``mix`` takes it.

    The other arguments must be those that ``choice`` was made from. It comes down to one cutoff per
    source, against which each document draws its key again. So the texts are shuffled only if the
    cutoffs are too many to broadcast. Of rows with one id, the one that was ``measured`` is taken.
    """
    # In key order, a source's copy count drops by one after this document and is otherwise constant.
    cutoff = F.max(F.struct("copies", F.struct("draw", "doc_id").alias("place"))).alias(
        "cutoff"
    )
    cutoffs = stored(mixture.groupBy(_source_key().alias("key")).agg(cutoff), "cutoffs")
    (estimated_bytes,) = cutoffs.selectExpr(
        f"{_BYTES_PER_CUTOFF} * count(*) + zeroifnull(sum(octet_length(key.source)))"
    ).first()

    unique_docs = deduplicate_by_doc_id(
        docs.select(*_measure_columns(size, quality), F.struct("*").alias("row"))
    )
    keyed = unique_docs.withColumn("key", _source_key())
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        joined = keyed.join(F.broadcast(cutoffs), "key")
    else:
        joined = join_skewed(keyed, cutoffs, ["key"])
    is_after_cutoff = F.struct(_sampling_key(seed).alias("draw"), "doc_id") > F.col(
        "cutoff.place"
    )
    copies = F.col("cutoff.copies").cast("int") - is_after_cutoff.cast("int")
    return joined.select(F.inline(F.array_repeat("row", copies)))


def _measure_columns(size: Column, quality: Column) -> list[Column]:
    non_nan_quality = F.nanvl(quality.cast("double"), F.lit(0.0))
    return [
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.greatest(non_nan_quality, F.lit(MIN_QUALITY)).alias("quality"),
    ]


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source")


def _sampling_key(seed: int) -> Column:
    """Return an exponentially distributed sampling key; higher quality yields smaller keys."""
    return -F.log(hash_to_uniform("doc_id", F.lit(seed))) / F.col("quality")


def _solve_size_per_weight(sources: DataFrame, cap: Column, fraction: float) -> float:
    """Solve for the size per unit of weight. Each iteration caps more sources and raises it."""
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * F.col("weight")
        remaining_budget = fraction * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
