"""Entity resolution queries that cluster linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetie.plans import clusters
from tunetie.queries.cleaning import clean_assets_fuzzy, clean_catalog_exact
from tunetie.queries.equal_titles import confident_matches
from tunetie.queries.inputs import load_exact_inputs
from tunetie.queries.near_titles import link_two_catalogs


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matched songs and assets into connected components, each representing one work."""
    return clusters.match_clusters(confident_matches(spark, data_dir))


def catalog_work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate catalog songs into works, each with a canonical ID and title."""
    return clusters.cluster_works(clean_catalog_exact(spark, data_dir))


def title_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each asset title to the most frequent spelling among its variants."""
    return clusters.cluster_title_variants(clean_assets_fuzzy(spark, data_dir))


def writer_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each writer name in the catalog and asset export to its most frequent spelling."""
    return clusters.cluster_writer_spellings(*load_exact_inputs(spark, data_dir))


def one_to_one_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily reduce cross-catalog links to a one-to-one ID mapping, best links first."""
    return clusters.resolve_one_to_one_links(
        link_two_catalogs(spark, data_dir), "custom_id"
    )
