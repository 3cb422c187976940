"""Exact item co-occurrence metrics, computed without enumerating all item pairs in each basket.

A single basket may contain a large fraction of all items, so a self-join could produce far more rows than
the input. Every operator here skips pair expansion for each item's largest baskets, or avoids it entirely.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from ordermill.operators.convergence import ConvergenceMonitor
from ordermill.operators.keys import lookup, union_all
from ordermill.operators.tiles import join_in_tiles
from ordermill.operators.windows import top_per_group
from ordermill.sources.scratch import materialize, materialize_with_metrics, release


@dataclass(frozen=True)
class Baskets:
    """Item memberships for a set of ``count`` baskets.

    ``contents`` holds every distinct (``basket``, ``item``) pair. ``members`` holds ``basket_no``, ``size`` and
    ``item`` for baskets with more than one item.
    """

    count: int
    contents: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, basket_col: str, item_col: str) -> "Baskets":
        """Build baskets from ``rows``, dropping duplicates and rows with a null basket or item."""
        contents = materialize(
            rows.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        sizes = contents.groupBy("basket").agg(F.count("*").alias("size"))
        observation = Observation()
        multi_item_baskets = sizes.observe(
            observation, F.count("*").alias("baskets")
        ).filter(col("size") > 1)
        multi_item_baskets = materialize(
            multi_item_baskets.withColumn("basket_no", monotonically_increasing_id())
        )
        members = lookup(contents, multi_item_baskets, "basket", "inner").select(
            "basket_no", "size", "item"
        )
        return cls(observation.get["baskets"], contents, materialize(members))


def frequent_pairs(
    baskets: Baskets, min_baskets: int, tile_rows: int = 256
) -> DataFrame:
    """Return ``item``, ``other`` and ``baskets`` for pairs that co-occur in at least ``min_baskets`` baskets.

    Uses prefix filtering (Chaudhuri et al., ICDE 2006). Each item's ``min_baskets - 1`` largest baskets form
    its suffix and the rest form its prefix. A frequent pair must share a basket in both items' prefixes, so
    candidate pairs are generated from the prefixes, and the suffixes are probed only for those candidates.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    members = baskets.members.withColumn("bulk", struct("size", "basket_no"))
    suffixes = materialize(
        top_per_group(members, ["item"], [desc("bulk")], min_baskets - 1, "place")
    )
    cutoffs = suffixes.groupBy("item").agg(F.min("bulk").alias("cut"))
    prefixes = lookup(members, cutoffs, "item").filter(
        isnull("cut") | (col("bulk") < col("cut"))
    )
    prefixes = materialize(
        prefixes.select("basket_no", struct("cut", "item").alias("member"))
    )

    # Put the item with the lower cutoff first, so any remaining shared basket must be in that item's suffix.
    candidates = (
        join_in_tiles(
            prefixes,
            prefixes.withColumnRenamed("member", "partner"),
            "basket_no",
            tile_rows,
        )
        .filter(col("member") < col("partner"))
        .groupBy(col("member.item").alias("item"), col("partner.item").alias("other"))
        .agg(F.count("*").alias("meetings"))
    )
    probes = lookup(candidates, suffixes.select("item", "basket_no"), "item")
    memberships = members.select(
        "basket_no", col("item").alias("other"), lit(True).alias("found")
    )
    return (
        lookup(probes, memberships, ["basket_no", "other"])
        .groupBy("item", "other")
        .agg((F.max("meetings") + F.count("found")).alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


@dataclass(frozen=True)
class BasketNetwork:
    """Item co-occurrence graph, weighted by shared basket count and stored as bipartite item-basket links.

    ``items`` holds ``item``, ``item_no``, ``baskets``, ``total_weight`` and the item's ``largest`` basket.
    """

    items: DataFrame
    links: DataFrame
    mean_weight: float

    @classmethod
    def of(cls, baskets: Baskets) -> "BasketNetwork":
        """Build the graph, numbering items with the same largest basket consecutively within each partition."""
        items = (
            baskets.members.groupBy("item")
            .agg(
                F.count("*").alias("baskets"),
                F.sum(col("size") - 1).alias("total_weight"),
                F.max(struct("size", "basket_no")).alias("largest"),
            )
            .sortWithinPartitions("largest")
        )
        items, metrics = materialize_with_metrics(
            items.withColumn("item_no", monotonically_increasing_id()),
            mean_weight=avg("total_weight"),
        )
        links = lookup(baskets.members, items, "item", "inner").select(
            "basket_no", "size", "item_no", col("largest.basket_no").alias("largest_no")
        )
        return cls(items, materialize(links), metrics["mean_weight"] or 1.0)

    def neighbour_counts(
        self, tile_rows: int = 256, large_size: int = 1024
    ) -> DataFrame:
        """Return ``items`` with ``neighbour_count``, each item's exact number of distinct neighbours.

        An item's largest basket is counted from its size. Its other baskets are unioned as bitsets (64 items per
        word), with already counted items masked out. Items with the same baskets of over ``large_size`` items share
        a representative (``proxy``). Those baskets are unioned only for the representative, which keeps the cost
        linear when very large baskets overlap.
        """
        item_bit = expr("shiftleft(1L, int(item_no & 63))")
        basket_bitsets = self.links.groupBy(
            "basket_no", shiftright("item_no", 6).alias("word")
        )
        basket_bitsets = materialize(basket_bitsets.agg(bit_or(item_bit).alias("bits")))

        def subtract_bitsets(
            left: DataFrame, right: DataFrame, right_key: str, left_key: str
        ) -> DataFrame:
            masks = right.select(
                col(right_key).alias(left_key), "word", col("bits").alias("known")
            )
            remaining_bits = expr("bits & ~coalesce(known, 0L)")
            return (
                lookup(left, masks, [left_key, "word"])
                .withColumn("bits", remaining_bits)
                .drop("known")
            )

        def union_bitsets(links: DataFrame) -> DataFrame:
            grouped = join_in_tiles(
                links, basket_bitsets, "basket_no", tile_rows
            ).groupBy("item_no", "proxy", "largest_no", "word")
            return subtract_bitsets(
                grouped.agg(bit_or("bits").alias("bits")),
                basket_bitsets,
                "basket_no",
                "largest_no",
            )

        def count_bits(bitsets: DataFrame, key: str, output_col: str) -> DataFrame:
            return bitsets.groupBy(key).agg(F.sum(bit_count("bits")).alias(output_col))

        other_links = self.links.filter(col("basket_no") != col("largest_no"))
        is_large = col("size") > large_size
        proxies = materialize(_find_representative_items(other_links.filter(is_large)))
        other_links = lookup(other_links, proxies, "item_no")
        shared_bitsets = materialize(
            union_bitsets(
                other_links.filter(is_large & (col("item_no") == col("proxy")))
            )
        )
        item_bitsets = subtract_bitsets(
            union_bitsets(other_links.filter(~is_large)),
            shared_bitsets,
            "proxy",
            "proxy",
        )

        counts = self.items.join(proxies, "item_no", "left").join(
            count_bits(item_bitsets, "item_no", "own"), "item_no", "left"
        )
        degree = (
            col("largest.size") - 1 + zeroifnull("common") + zeroifnull("own")
        ).alias("neighbour_count")
        return lookup(
            counts, count_bits(shared_bitsets, "proxy", "common"), "proxy"
        ).select(*self.items.columns, degree)

    def page_rank(self, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
        """Return ``item_no`` and its weighted PageRank ``score``, with mean 1 and accurate to within ``tolerance``.

        The weights are symmetric, so Chebyshev acceleration applies, and scores proportional to
        ``total_weight`` are a good initial estimate. Iteration stops on an error bound rather than a fixed count:
        if a step changes no score by more than ``tolerance`` times its ``error_scale``, every score is within
        ``tolerance`` of its exact value. The scale relies on a lower bound on all score-to-weight ratios.
        """
        weight = col("total_weight")
        init_score = 1 - damping + damping * weight / self.mean_weight
        state = self.items.select(
            "item_no",
            "baskets",
            weight,
            init_score.alias("trial"),
            init_score.alias("earlier"),
        )
        acceleration = 1.0
        ratio_lower_bound = 0.0
        monitor = ConvergenceMonitor("The basket rank")
        while True:
            error_scale = (1 - damping) * (1 + ratio_lower_bound * weight) / 2
            previous_state = state
            state, metrics = materialize_with_metrics(
                self._rank_step(previous_state, damping, acceleration),
                error=F.max(F.abs(col("score") - col("earlier")) / error_scale),
                least_ratio=F.min(col("score") / weight) * (1 - tolerance),
            )
            release(previous_state)
            if metrics["error"] is None or (
                metrics["error"] <= tolerance
                and ratio_lower_bound <= metrics["least_ratio"]
            ):
                return state.select("item_no", "score")
            monitor.note(metrics["error"])
            ratio_lower_bound = max(0.0, 0.9 * metrics["least_ratio"])
            acceleration = 1 / (
                1 - damping**2 * (0.5 if acceleration == 1.0 else acceleration / 4)
            )

    def _rank_step(
        self, state: DataFrame, damping: float, acceleration: float
    ) -> DataFrame:
        """Propagate ``trial`` scores from items to baskets and back, subtracting each item's own contribution."""
        contribution = col("trial") / col("total_weight")
        links = self.links.select("basket_no", "item_no")
        link_contributions = links.join(
            state.select("item_no", contribution.alias("share")), "item_no"
        )
        basket_totals = link_contributions.groupBy("basket_no").agg(
            F.sum("share").alias("pooled")
        )
        state_aggs = (
            F.max(name).alias(name)
            for name in ("baskets", "total_weight", "trial", "earlier")
        )
        score = (
            1 - damping + damping * (col("received") - col("baskets") * contribution)
        )
        return (
            union_all([lookup(links, basket_totals, "basket_no", "inner"), state])
            .groupBy("item_no")
            .agg(F.sum("pooled").alias("received"), *state_aggs)
            .select(
                "item_no",
                "baskets",
                "total_weight",
                score.alias("score"),
                (col("earlier") + acceleration * (score - col("earlier"))).alias(
                    "trial"
                ),
                col("trial").alias("earlier"),
            )
        )


def _find_representative_items(links: DataFrame) -> DataFrame:
    """Map each item to its ``proxy``: the lowest ``item_no`` with the same baskets in ``links`` and largest basket.

    Basket sets are compared by two sums of 64-bit hashes to avoid collecting an item's baskets into a single row.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), "basket_no").cast("decimal(38)")) for seed in range(2)
    )
    signatures = links.groupBy("item_no").agg(
        array(F.max("largest_no"), *hash_sums).alias("signature")
    )
    representatives = signatures.groupBy("signature").agg(
        F.min("item_no").alias("proxy")
    )
    return lookup(signatures, representatives, "signature", "inner").select(
        "item_no", "proxy"
    )
