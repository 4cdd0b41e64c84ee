"""Graph reports on artists who are credited together in the play table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    posexplode,
)

from playlog.functions.artists import distinct_artist_ids
from playlog.operators.graphs import (
    symmetrize_edges,
    detect_communities,
    connected_components,
    assign_group_ids,
    shortest_paths,
)
from playlog.sources.tables import read_plays
from playlog.workspace import stage


def _count_plays_by_lineup(plays: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``plays`` grouped by lineup (the array of credited ``artists``) and ``extra_keys``."""
    artists = distinct_artist_ids().alias("artists")
    return plays.groupBy(artists, *extra_keys).agg(count("*").alias("plays"))


def _artist_pairs(lineups: DataFrame) -> DataFrame:
    """Explode lineups into artist pairs ``a < b``. Fan-out is bounded by a song's credit count."""
    return (
        lineups.select("*", posexplode("artists").alias("place", "a"))
        .withColumn("b", expr("explode(slice(artists, place + 2, size(artists)))"))
        .drop("artists", "place")
    )


def _build_artist_graph(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the collaboration graph's nodes (artists with play counts) and distinct edges."""
    lineups = stage(_count_plays_by_lineup(plays), "line-ups")
    artists = lineups.select(explode("artists").alias("node"), "plays")
    return (
        artists.groupBy("node").agg(F.sum("plays").alias("plays")),
        _artist_pairs(lineups).select("a", "b").distinct(),
    )


def count_collaborations(plays: DataFrame) -> DataFrame:
    """Count shared plays and songs per artist pair, pre-aggregating by lineup before pairing."""
    lineups = _count_plays_by_lineup(
        plays.filter("array_size(artists_id) > 1"), "song_id"
    )
    return (
        _artist_pairs(lineups)
        .groupBy(col("a").alias("artist_a"), col("b").alias("artist_b"))
        .agg(F.sum("plays").alias("plays"), count_distinct("song_id").alias("songs"))
    )


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairs of artists who are credited together."""
    return count_collaborations(read_plays(spark, data_dir))


def find_artist_components(plays: DataFrame) -> DataFrame:
    """Return each artist's degree and connected component, identified by its lowest artist id."""
    artists, edges = _build_artist_graph(plays)
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("partners"))
    node_labels = artists.join(connected_components(edges), "node", "left").select(
        "node", coalesce("root", "node").alias("label")
    )
    return (
        assign_group_ids(node_labels)
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS artist_id",
            "group_id AS component_id",
            "group_size AS component_size",
            "coalesce(partners, 0) AS partners",
        )
    )


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connected components of the collaboration graph."""
    return find_artist_components(read_plays(spark, data_dir))


def compute_artist_hops(plays: DataFrame) -> DataFrame:
    """Compute shortest path lengths from the most played artist; null for unreachable artists."""
    artists, edges = _build_artist_graph(plays)
    source_node = artists.orderBy(desc("plays"), "node").limit(1)
    return artists.join(shortest_paths(edges, source_node), "node", "left").selectExpr(
        "node AS artist_id", "hops", "via AS via_artist_id"
    )


def artist_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each artist's hop count and predecessor on the path from the most played artist."""
    return compute_artist_hops(read_plays(spark, data_dir))


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Deterministically assign each artist to a community, identified by its lowest artist id."""
    artists, edges = _build_artist_graph(plays)
    node_labels = artists.join(detect_communities(edges), "node", "left").select(
        "node", coalesce("label", "node").alias("label")
    )
    return assign_group_ids(node_labels).selectExpr(
        "node AS artist_id", "group_id AS community_id", "group_size AS community_size"
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report communities of artists who mostly collaborate with each other."""
    return detect_artist_communities(read_plays(spark, data_dir))
