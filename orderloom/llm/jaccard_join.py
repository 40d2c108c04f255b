"""Exact, size-aware Jaccard similarity self-join on word shingles (Deng, Tao and Li, 2018).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets with too many shingles that occur in no other set cannot match and are pruned. Counting
   one slice of the hash range rules out nearly all sets; the rest are processed in full.
3. Shingles that occur in exactly the same sets, such as those of a copied passage, form a *block*.
   Their posting lists are identical, so one shingle represents the block, weighted by its size.
4. Prefix filtering: with blocks sorted by ascending document frequency, two matching sets share
   two shingles in their prefixes.
5. *Light* sets, up to a boundary size, enumerate the two-element subsets of their prefixes and
   are joined on them. *Heavy* sets would have too many subsets, so they scan the posting lists of
   their individual shingles instead. The boundary minimizes the estimated total cost.
6. Every candidate pair is verified on the full sets.

None of the filters produces false negatives. Shingles and their posting lists are compared by
64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import sizes_to_offsets, to_list_array
from orderloom.llm.corpus import (
    ColumnBatch,
    deduplicate_by_doc_id,
    map_batches,
    map_text_batches,
    stored,
    select_texts,
)
from orderloom.llm.shingles import build_shingle_sets
from orderloom.operators.components import find_connected_components
from orderloom.operators.joins import filter_by_keys
from orderloom.operators.skew import join_skewed

# Width of the hash slice, as a multiple of the maximum fraction of unshared shingles in a match.
_SLICE_FACTOR = 1.5

# Growth factor between the size buckets considered for the light/heavy boundary.
_SIZE_STEP = 1.25

# Switch to exhaustive comparison once there are at most this many unresolved pairs per entry.
_PAIRS_PER_ENTRY = 4

# Number of edges a task holds in memory at once (about 50 MB).
_LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    A text with fewer than ``width`` words forms a single shingle. A null text or one without words
    has no shingles and never matches. Rows are deduplicated by id and null ids are dropped, as in
    ``deduplicate_by_doc_id``. Empty input gives an empty result.

    ``boundary``, the maximum size of a light set, affects only performance, never the result.
    """

    docs: DataFrame
    width: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest id.

        Pairs that are already connected are never generated. Each posting list first compares its
        entries with one pivot, which connects a near-duplicate cluster of any size in linear time.
        Only the pairs that are still in different components are then compared exhaustively.
        """
        entries = self._entries.withColumn("component", F.col("id"))
        roots = entries.selectExpr("id", "component").limit(0)
        prev_n_pairs = math.inf
        while True:
            unresolved_lists = stored(_find_unresolved_posting_lists(entries), "lists")
            n_pairs, n_entries = unresolved_lists.agg(
                F.sum("pairs"), F.sum("entries")
            ).first()
            if not n_pairs:
                break
            entries = stored(
                join_skewed(entries, unresolved_lists, ["signature"]), "entries"
            )
            is_last_pass = (
                n_pairs <= _PAIRS_PER_ENTRY * n_entries or 2 * n_pairs > prev_n_pairs
            )
            candidates = (
                _generate_all_candidates(entries)
                if is_last_pass
                else _generate_pivot_candidates(entries)
            )
            edges = stored(self._verified(candidates).union(roots), "links")
            roots = find_connected_components(_compress_paths(edges)).toDF(
                "id", "component"
            )
            if is_last_pass:
                break
            entries = _with_components(entries.select(*self._entries.columns), roots)
            prev_n_pairs = n_pairs
        labeled = _with_components(
            self.membership.withColumnRenamed("representative", "id"), roots
        )
        return labeled.select(
            "doc_id", "n_shingles", F.col("component").alias("component_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of ``membership`` representatives as ``low_id``, ``high_id``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids this.
        """
        return self._verified(
            _generate_all_candidates(self._entries.withColumn("component", F.col("id")))
        )

    @cached_property
    def membership(self) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same set."""
        min_ids = self._profiles.groupBy("digest").agg(F.min("doc_id").alias("first"))
        members = join_skewed(
            self._profiles.drop("slice"), stored(min_ids, "firsts"), ["digest"]
        )
        representative = F.expr("if(n_shingles = 0, doc_id, first) AS representative")
        return stored(members.select("doc_id", "n_shingles", representative), "members")

    @cached_property
    def _profiles(self) -> DataFrame:
        """Each set's size, digest and shingles within the sampled hash slice."""
        width = self.width
        fraction = _SLICE_FACTOR * (100 - self.percent) / 100
        max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
        schema = "doc_id long, n_shingles long, digest binary, slice array<long>"
        profiles = map_text_batches(
            self._texts,
            lambda batch: _profile_shingle_sets(batch, width, max_hash),
            schema,
        )
        return stored(profiles, "profiles")

    @cached_property
    def _texts(self) -> DataFrame:
        return deduplicate_by_doc_id(select_texts(self.docs))

    @cached_property
    def _sets(self) -> DataFrame:
        """``id`` and ``shingles`` of the representatives that pass the unshared-shingle filter."""
        duplicate_ids = self.membership.filter("doc_id != representative").select(
            "doc_id"
        )
        distinct = filter_by_keys(
            self._profiles, duplicate_ids, duplicate_ids.count(), "anti"
        )
        unshared_counts = (
            distinct.select("doc_id", F.explode("slice").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_alone"))
        )
        can_match = f"100 * coalesce(n_alone, 0) <= {100 - self.percent} * n_shingles"
        candidates = (
            distinct.filter("n_shingles > 0")
            .join(unshared_counts, "doc_id", "left")
            .filter(can_match)
        )
        ids = stored(candidates.select("doc_id"), "possible")
        texts = filter_by_keys(self._texts, ids, ids.count(), "semi")
        width = self.width
        schema = "id long, shingles array<long>"
        return stored(
            map_text_batches(
                texts, lambda batch: _build_full_shingle_sets(batch, width), schema
            ),
            "sets",
        )

    @cached_property
    def _rare_blocks(self) -> DataFrame:
        """Each set's blocks that may contain the first or second shingle it shares with a match.

        ``rest`` counts the set's shingles in that block and in all more frequent blocks.
        """
        size = F.size("shingles").cast("long").alias("size")
        postings = self._sets.select("id", size, F.explode("shingles").alias("shingle"))
        blocks = stored(_find_shared_blocks(postings), "blocks")
        block_postings = filter_by_keys(
            postings, blocks.select("shingle"), blocks.count(), "semi"
        )
        window = Window.partitionBy("id").orderBy(F.desc("holders"), F.desc("shingle"))
        return stored(
            join_skewed(block_postings, blocks, ["shingle"])
            .select(
                "id",
                "size",
                "shingle",
                "weight",
                F.sum("weight").over(window).alias("rest"),
            )
            .filter(f"100 * (rest + 1) >= {self.percent} * size"),
            "rare",
        )

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Each set's prefix blocks, rarest first, with their frequency in prefixes as ``holders``.

        A block is dropped if the rest of the set is too small to match even the smallest set that
        has the block in its prefix.
        """
        by_block = self._rare_blocks.groupBy("shingle")
        block_stats = by_block.agg(
            F.count("*").alias("holders"), F.min("size").alias("smallest")
        )
        blocks = F.collect_list(F.struct("rest", "shingle", "weight", "holders"))
        return stored(
            join_skewed(
                self._rare_blocks, block_stats.filter("holders > 1"), ["shingle"]
            )
            .filter(self._is_enough(F.expr("rest + 1"), F.expr("size + smallest")))
            .groupBy("id", "size")
            .agg(F.sort_array(blocks, asc=False).alias("prefix"))
            .withColumn("length", F.size("prefix")),
            "prefixes",
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The inverted index, with one row per set and ``signature``.

        ``room`` is an upper bound on the overlap if the signature is the first one that two sets
        share. In each pair, the larger set *probes* the index and the smaller set is *indexed*.
        """
        boundary = (
            choose_size_boundary(self._prefixes)
            if self.boundary is None
            else self.boundary
        )
        exploded = self._prefixes.select(
            "*", F.posexplode("prefix").alias("at", "block")
        )
        exploded = exploded.select("id", "size", "prefix", "at", "block.*")
        light = exploded.filter(f"size <= {boundary}")
        # Blocks are always shared in full, so the first two shared shingles span two blocks only
        # if the rarer block is a single shingle. Such a block alone gives an overlap of one.
        within_block = light.selectExpr(
            "xxhash64(shingle)", "id", "size", "if(weight > 1, rest, 1)", "true"
        )
        rarer_blocks_expr = (
            "explode(filter(slice(prefix, 1, at), block -> block.weight = 1)) AS rarer"
        )
        cross_block = light.selectExpr("*", rarer_blocks_expr).selectExpr(
            "xxhash64(rarer.shingle, shingle)", "id", "size", "rest + 1", "true"
        )
        single_shingle = exploded.filter(f"100 * size > {self.percent * boundary}")
        single_shingle = single_shingle.selectExpr(
            "shingle", "id", "size", "rest", f"size > {boundary}"
        )
        entries = within_block.union(cross_block).union(single_shingle)
        entries = entries.toDF("signature", "id", "size", "room", "probes")
        entries = entries.filter(f"100 * room >= {self.percent} * size")
        is_indexed = self._is_enough(F.col("room"), 2 * F.col("size"))
        return stored(
            entries.withColumn("indexed", is_indexed).filter("indexed OR probes"),
            "index",
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (``id``, ``other.id``) that meet the similarity threshold."""
        can_match = self._is_enough(
            F.least("room", "other.room"), F.expr("size + other.size")
        )
        id_exprs = "least(id, other.id) AS low_id", "greatest(id, other.id) AS high_id"
        pairs = stored(
            candidates.filter(can_match).selectExpr(*id_exprs).distinct(), "candidates"
        )
        # Both sides of these joins are freshly shuffled, so Spark can split skewed partitions.
        joined = pairs.join(self._sets.toDF("high_id", "high"), "high_id")
        joined = joined.join(self._sets.toDF("low_id", "low"), "low_id")
        overlap = F.size(F.array_intersect("low", "high"))
        matches = joined.filter(
            self._is_enough(overlap, F.size("low") + F.size("high"))
        )
        return matches.select("low_id", "high_id")

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        overlap = overlap.cast("long")
        return 100 * overlap >= self.percent * (size_sum - overlap)


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the light/heavy set size boundary that minimizes the estimated cost.

    A light set's cost is its number of subsets; a heavy set's is the total length of its posting
    lists. Collects one row per size bucket to the driver, fewer than a hundred in total.
    """
    savings_expr = (
        "aggregate(prefix.holders, 0D, (sum, n) -> sum + n) - length / 2 * (length - 1)"
    )
    by_size = prefixes.groupBy(F.ceil(F.log(_SIZE_STEP, "size")))
    buckets = sorted(by_size.agg(F.max("size"), F.sum(F.expr(savings_expr))).collect())
    cumulative_savings = accumulate((savings for _, _, savings in buckets), initial=0.0)
    return max(zip(cumulative_savings, [0, *(size for _, size, _ in buckets)]))[1]


def _find_shared_blocks(postings: DataFrame) -> DataFrame:
    """Return the smallest ``shingle``, ``weight`` and set count (``holders``) per shared block."""
    return (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("id")).alias("digest"))
        .filter("holders > 1")
        .groupBy("holders", "digest")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
        .drop("digest")
    )


def _find_unresolved_posting_lists(entries: DataFrame) -> DataFrame:
    """Return the posting lists with cross-component ``pairs``, each with a pivot (``central``).

    The pivot is the indexed entry with the lowest fraction of rarer shingles, taken from the
    list's smallest component.
    """
    pivot = F.struct(
        F.expr("1 - room / size AS rarer"), "id", "size", "room", "component"
    )
    component_stats = entries.groupBy("signature", "component").agg(
        F.count("*").alias("entries"),
        F.count_if("indexed").cast("double").alias("indexed"),
        F.count_if("probes").cast("double").alias("probes"),
        F.min(F.when(F.col("indexed"), pivot)).alias("central"),
    )
    posting_lists = component_stats.groupBy("signature").agg(
        F.sum("entries").alias("entries"),
        F.expr("sum(indexed) * sum(probes) - sum(indexed * probes) AS pairs"),
        F.expr(
            "min(if(indexed > 0, struct(entries, central), null)).central AS central"
        ),
    )
    return posting_lists.filter("pairs > 0")


def _generate_pivot_candidates(entries: DataFrame) -> DataFrame:
    return entries.filter("component != central.component").withColumnRenamed(
        "central", "other"
    )


def _generate_all_candidates(entries: DataFrame) -> DataFrame:
    """Join probes by signature to indexed entries of equal or smaller size in other components."""
    other = F.struct("id", "size", "room").alias("other")
    index = entries.filter("indexed").select(
        "signature", F.col("component").alias("theirs"), other
    )
    components = stored(index.drop("other").distinct(), "parts")
    probes = join_skewed(entries.filter("probes"), components, ["signature"]).filter(
        "component != theirs"
    )
    return probes.join(index, ["signature", "theirs"]).filter("other.size <= size")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition of the materialized edges to save global iterations."""
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    return map_batches(
        edges.repartition(n_partitions), _build_star_edges, "low_id long, high_id long"
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Yield an edge from each id to the smallest id in its partition-local component."""
    if endpoints := [
        np.stack([batch["low_id"], batch["high_id"]]) for batch in batches
    ]:
        ids, codes = np.unique(np.hstack(endpoints), return_inverse=True)
        roots, (low, high) = np.arange(len(ids)), codes.reshape(2, -1)
        while (low != high).any():
            np.minimum.at(roots, np.maximum(low, high), np.minimum(low, high))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            low, high = roots[low], roots[high]
        yield {"low_id": ids[roots], "high_id": ids}


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_skewed(rows, roots, ["id"], "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _profile_shingle_sets(
    batch: pa.RecordBatch, width: int, max_hash: int
) -> ColumnBatch:
    shingles, offsets = build_shingle_sets(batch["text"], width)
    in_slice = shingles <= max_hash
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": list(map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))),
        "slice": to_list_array(shingles[in_slice], sizes_to_offsets(in_slice)[offsets]),
    }


def _build_full_shingle_sets(batch: pa.RecordBatch, width: int) -> ColumnBatch:
    return {
        "id": batch["doc_id"],
        "shingles": to_list_array(*build_shingle_sets(batch["text"], width)),
    }
