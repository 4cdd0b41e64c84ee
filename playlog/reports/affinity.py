"""Affinity reports: artist similarity, listener similarity and frequent artist itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from playlog.functions.artists import distinct_artist_ids, primary_artist_id
from playlog.functions.clock import utc_date
from playlog.operators.overlaps import most_similar_sets, similar_set_pairs
from playlog.sources.tables import read_events
from playlog.workspace import stage

_ITEMSET_COLUMNS = ("artist_a", "artist_b", "artist_c")


def rank_similar_artists(
    events: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's ``top_n`` most similar artists by cosine similarity of listener sets."""
    audiences = events.select(explode(distinct_artist_ids()), "listener_id").toDF(
        "set_id", "member"
    )
    return most_similar_sets(audiences.distinct(), top_n, min_shared).toDF(
        "artist_id", "rank", "similar_artist_id", "shared_listeners", "similarity"
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most similar artists for each artist, based on audience overlap."""
    return rank_similar_artists(read_events(spark, data_dir))


def find_similar_listeners(
    events: DataFrame, threshold: float = 0.3, min_songs: int = 10
) -> DataFrame:
    """Return listener pairs whose song sets have a Jaccard similarity of at least ``threshold``.

    Similarities are exact, and there are no false negatives.
    """
    song_sets = (
        events.selectExpr("listener_id AS set_id", "song_id AS member")
        .dropna()
        .distinct()
    )
    return similar_set_pairs(song_sets, threshold, min_songs).toDF(
        "listener_a", "listener_b", "shared_songs", "similarity"
    )


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of listeners with similar song sets."""
    return find_similar_listeners(read_events(spark, data_dir))


def _extend(itemsets: DataFrame, item_column: str) -> DataFrame:
    """Explode ``later`` into ``item_column``, leaving only the subsequent artists in ``later``."""
    return (
        itemsets.select("*", posexplode("later").alias("place", item_column))
        .withColumn("later", expr("slice(later, place + 2, size(later))"))
        .drop("place")
    )


def _with_lift(
    itemsets: DataFrame, singletons: DataFrame, total_baskets: int
) -> DataFrame:
    """Add each itemset's ``support`` and ``lift`` (support over the product of item supports)."""
    support = col("baskets") / total_baskets
    for item in _ITEMSET_COLUMNS:
        item_support = singletons.select(
            col("artist").alias(item), support.alias(f"{item}_support")
        )
        itemsets = itemsets.join(item_support, item, "left")
    expected_support = expr(
        " * ".join(f"coalesce({item}_support, 1)" for item in _ITEMSET_COLUMNS)
    )
    return itemsets.select(
        *_ITEMSET_COLUMNS,
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def find_frequent_artist_sets(
    events: DataFrame, inverse_min_support: int = 200, min_baskets: int = 2
) -> DataFrame:
    """Return pairs and triples of primary artists with support >= ``1 / inverse_min_support``.

    Uses Apriori with one basket per listener and UTC day: only frequent artists form pairs, and
    only frequent pairs are extended. The number of frequent artists is at most
    ``inverse_min_support`` times the mean basket size, which bounds the work per basket regardless
    of its size. Identical baskets are aggregated before candidates are generated.
    """
    basket = struct("listener_id", utc_date("polled_at_ms").alias("date")).alias(
        "basket"
    )
    items = (
        events.select(basket, primary_artist_id().alias("artist")).dropna().distinct()
    )
    items = stage(items, "basket-items")
    total_baskets = items.select("basket").distinct().count()
    is_frequent = (col("baskets") >= min_baskets) & (
        col("baskets") * inverse_min_support >= total_baskets
    )

    def find_frequent(candidates: DataFrame, item_columns: Sequence[str]) -> DataFrame:
        counts = candidates.groupBy(*item_columns).agg(
            F.sum("baskets").alias("baskets")
        )
        return stage(counts.filter(is_frequent), "frequent-sets")

    singletons = find_frequent(items.withColumn("baskets", lit(1)), ["artist"])
    baskets = (
        items.join(singletons, "artist", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("artist")).alias("later"))
        .filter("size(later) > 1")
        .groupBy("later")
        .agg(count("*").alias("baskets"))
    )
    first, second, third = _ITEMSET_COLUMNS
    candidate_pairs = _extend(
        _extend(stage(baskets, "baskets"), first).hint("rebalance"), second
    )
    pairs = find_frequent(candidate_pairs, [first, second])
    candidate_triples = _extend(
        candidate_pairs.join(pairs, [first, second], "left_semi"), third
    )
    suffix_pairs = pairs.toDF(second, third, "tail_baskets")
    triples = find_frequent(
        candidate_triples.join(suffix_pairs, [second, third], "left_semi"),
        _ITEMSET_COLUMNS,
    )
    return _with_lift(
        pairs.unionByName(triples, allowMissingColumns=True), singletons, total_baskets
    )


def artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report artists that listeners often play on the same day, for seeding mixes."""
    return find_frequent_artist_sets(read_events(spark, data_dir))
