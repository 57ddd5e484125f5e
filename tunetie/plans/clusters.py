"""Entity resolution from pairwise links: works, title and name variants, and id mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetie.functions.tokens import credited_names
from tunetie.operators.assignment import assign_one_to_one
from tunetie.operators.components import connected_components, with_components
from tunetie.operators.edit_join import edit_distance_self_join
from tunetie.operators.joins import skew_join
from tunetie.plans import near_title
from tunetie.plans.cleaning import UNKNOWN_WRITERS
from tunetie.sources.stages import stage

# Shorter texts are only an edit or two away from unrelated ones, so they are never linked.
MIN_LINKED_TEXT_LENGTH = 8


def match_clusters(matches: DataFrame) -> DataFrame:
    """Group matched songs and assets into connected components, keyed by their smallest song id."""
    edges = matches.selectExpr("concat('song:', song_id)", "concat('asset:', asset_id)")
    members = connected_components(edges).selectExpr(
        "substring_index(node, ':', 1) AS side",
        "substr(node, instr(node, ':') + 1) AS member_id",
        "component",
    )
    song_id = F.expr("if(side = 'song', member_id, NULL)").cast(
        matches.schema["song_id"].dataType
    )
    clusters = members.groupBy("component").agg(
        F.min(song_id).alias("cluster_id"),
        F.expr("count_if(side = 'song') AS cluster_songs"),
        F.expr("count_if(side = 'asset') AS cluster_assets"),
    )
    return skew_join(members, clusters, ["component"]).drop("component")


def cluster_works(songs: DataFrame) -> DataFrame:
    """Cluster near-duplicate songs into works, each with its smallest id and most frequent title."""
    songs = stage(songs)
    links = near_title.find_duplicate_songs(songs).select("song_id", "other_song_id")
    clustered_songs = stage(with_components(songs, "song_id", links))
    work_titles = (
        clustered_songs.groupBy("component", "title")
        .agg(F.count("*").alias("uses"))
        .groupBy("component")
        .agg(_most_frequent("title").alias("work_title"))
    )
    members = clustered_songs.select("song_id", "component").distinct()
    work_stats = members.groupBy("component").agg(
        F.min("song_id").alias("work_id"), F.count("*").alias("work_songs")
    )
    return skew_join(
        members, work_stats.join(work_titles, "component"), ["component"]
    ).drop("component")


def cluster_title_variants(assets: DataFrame, max_distance: int = 2) -> DataFrame:
    """Map each title to the most frequent title transitively linked to it by edit distance."""
    title_counts = assets.groupBy("title").agg(F.count("*").alias("uses"))
    return cluster_spellings(title_counts, "title", "canonical_title", max_distance)


def cluster_writer_spellings(
    songs: DataFrame, assets: DataFrame, max_distance: int = 1
) -> DataFrame:
    """Map each credited name to the most frequent spelling in its edit-distance cluster."""
    writer_credits = songs.select("composer").union(assets.select("writers"))
    names = F.explode(credited_names(F.col("composer"), UNKNOWN_WRITERS)).alias(
        "writer_name"
    )
    name_counts = (
        writer_credits.select(names)
        .groupBy("writer_name")
        .agg(F.count("*").alias("uses"))
    )
    return cluster_spellings(name_counts, "writer_name", "canonical_name", max_distance)


def cluster_spellings(
    text_counts: DataFrame, text: str, canonical_col: str, max_distance: int
) -> DataFrame:
    """Cluster distinct texts, adding the most frequent spelling (by `uses`) and `variants` count."""
    text_counts = stage(text_counts)
    eligible_texts = text_counts.filter(F.length(text) >= MIN_LINKED_TEXT_LENGTH)
    links = edit_distance_self_join(eligible_texts, text, max_distance)
    components = connected_components(links.drop("distance")).withColumnRenamed(
        "node", text
    )
    clusters = (
        components.join(text_counts, text)
        .groupBy("component")
        .agg(_most_frequent(text).alias(canonical_col), F.count("*").alias("variants"))
    )
    clustered_texts = skew_join(components, clusters, ["component"])
    return text_counts.join(clustered_texts, text, "left").select(
        *text_counts.columns,
        F.coalesce(canonical_col, text).alias(canonical_col),
        F.expr("nvl(variants, 1) AS variants"),
    )


def resolve_one_to_one_links(links: DataFrame, other_id_col: str) -> DataFrame:
    """Reduce the links between two catalogs to a one-to-one mapping, best links first."""
    assignments = assign_one_to_one(
        links, ("song_id", other_id_col), near_title.link_sort_keys()
    )
    return assignments.select(*links.columns)


def _most_frequent(text: str) -> Column:
    return F.expr(f"min_by(`{text}`, struct(-uses, `{text}`))")
