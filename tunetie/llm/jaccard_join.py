"""An exact Jaccard self-join of documents by vertical partitioning (Rong et al., ICDE 2017).

The global shingle ordering is split into equally weighted fragments, dividing each set into
segments. A pair's overlap is counted per fragment, and the partial overlaps are summed.

Only pairs that can reach the threshold are verified, and identical sets are deduplicated first. Two
similar sets must share a prefix shingle, so both appear in that shingle's *bucket*, where length,
positional and signature filters prune most pairs (Xiao et al., WWW 2008; Sandes et al., 2020).

Grouping needs even fewer pairs, since sets in the same connected component need not be compared. In
a large bucket, sets are first compared with two pivots, which connects a cluster of near-duplicates
in linear time. Only sets outside the largest component are then compared with the rest, using a
salted join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetie.llm.documents import document_key, frugal_stages, unique_column_name
from tunetie.llm.shingle_sets import SIGNATURE_WORDS, build_ranked_sets
from tunetie.operators.components import connected_components
from tunetie.operators.frames import union_all
from tunetie.operators.joins import skew_join, prefilter_join_sides
from tunetie.operators.sizing import spread_if_small
from tunetie.sources.stages import StageScope, stage, stage_all

# A bucket is large if more than this many sets are outside its largest component.
_LARGE_BUCKET_THRESHOLD = 8
_RANK_SENTINEL = (1 << 63) - 1


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (`doc_id`, `text`) with shingle Jaccard similarity of at least `percent` %.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased.
    A shorter text is a single shingle. A null or blank text has none and matches nothing. Matching
    is by row, so ids may be null or duplicated. `fragments` affects partitioning, not the result.
    """

    shingle_words: int = 5
    percent: int = 80
    fragments: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.fragments, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError(
                f"settings must be positive, and percent at most 100: {self}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each row.

        `component_id` is the smallest id in the row's connected component, and is null only if all
        ids in the component are null. Other input columns are ignored.
        """
        grouped = self._with_first_of_group(docs)
        return grouped.selectExpr(
            "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the smallest id in each group unchanged.

        Null ids sort last. Rows with the same id and text are deduplicated even if the text has no
        words.
        """
        key_col = unique_column_name(docs, "key")
        row_num_col = unique_column_name(docs, "place")
        duplicates = (
            self._with_first_of_group(docs)
            .filter("key <> first")
            .select("key")
            .toDF(key_col)
        )
        tiebreaker = F.to_json(
            F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))
        )
        # Cast to the staged key's exact type so the join reuses the window's shuffle of the texts.
        return (
            docs.withColumn(
                key_col, document_key().cast(duplicates.schema[key_col].dataType)
            )
            .withColumn(
                row_num_col,
                F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
            )
            .filter(F.col(row_num_col) == 1)
            .join(duplicates.distinct(), key_col, "anti")
            .drop(key_col, row_num_col)
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the mapping from documents to sets.

        Pairs have `left_set`, `right_set`, `n_common` and `n_union`; the mapping has `doc_id` and
        `set_id`. A cluster of n near-duplicates can produce n^2/2 pairs, so prefer `groups` unless
        the individual pairs are needed.
        """
        with frugal_stages(docs.sparkSession) as scope:
            ranked_sets = build_ranked_sets(docs, self.shingle_words, self.percent)
            postings, segments = self._index(ranked_sets, scope)
            edges = self._verified(self._candidates(postings, postings), segments)
            members = ranked_sets.dropna(subset="set_id").select("key.doc_id", "set_id")
            return scope.keep(edges), scope.keep(members)

    def _with_first_of_group(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key` and `size`, and its group representative's key as `first`."""
        with frugal_stages(docs.sparkSession) as scope:
            ranked_sets = build_ranked_sets(docs, self.shingle_words, self.percent)
            components = self._components(*self._index(ranked_sets, scope), scope)
            singletons = ranked_sets.filter("set_id IS NULL").selectExpr(
                "key", "size", "key AS first"
            )
            members = ranked_sets.dropna(subset="set_id").select(
                "key", "size", "set_id"
            )
            members = stage(_with_component(members, components))
            min_key = F.expr("min(struct(key.doc_id IS NULL, key)).key AS first")
            representatives = stage(members.groupBy("component").agg(min_key))
            grouped = skew_join(members, representatives, ["component"])
            return scope.keep(singletons.union(grouped.select(*singletons.columns)))

    def _index(
        self, ranked_sets: DataFrame, scope: StageScope
    ) -> tuple[DataFrame, DataFrame]:
        """Build the postings and segments for the distinct sets that may have a match."""
        sets = stage(
            ranked_sets.dropna(subset="set_id").drop("key").dropDuplicates(["set_id"])
        )
        prefixes, segments = stage_all(self._prefixes(sets), self._segments(sets))
        postings = stage(_prune_postings(prefixes, sets))
        scope.release(sets, prefixes)
        return postings, segments

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Explode each set into one row per prefix shingle, with the `remaining` shingle count."""
        prefix_len = f"int(size(ranks) - ({self.percent} * size + 99) div 100 + 1)"
        return sets.selectExpr(
            "set_id",
            "size",
            f"inline(transform(slice(ranks, 1, {prefix_len}), (rank, place) -> struct(rank AS rank,"
            " size(ranks) - place AS remaining, nvl(get(ranks, place - 1), -1) AS previous)))",
        )

    def _segments(self, sets: DataFrame) -> DataFrame:
        """Split each set into one `segment` per `fragment`, dropping empty segments.

        Fragment boundaries are quantiles of a sample of one rank per set.
        """
        sample = sets.selectExpr("ranks[pmod(hash(set_id), size(ranks))] AS rank")
        quantiles = [i / self.fragments for i in range(self.fragments)]
        bounds = [
            0,
            *map(int, sample.approxQuantile("rank", quantiles, 0.01)[1:]),
            _RANK_SENTINEL,
        ]
        exprs = ", ".join(
            f"filter(ranks, r -> r >= {a}L AND r < {b}L)" for a, b in pairwise(bounds)
        )
        segments = sets.selectExpr(
            "set_id", f"posexplode(array({exprs})) AS (fragment, segment)"
        )
        return segments.filter("size(segment) > 0")

    def _components(
        self, postings: DataFrame, segments: DataFrame, scope: StageScope
    ) -> DataFrame:
        """Return the connected `component` of each matched `node`.

        Pivots are used as long as each iteration at least halves the pair count in large buckets.
        """
        edges, components, prev_num_pairs = [], None, inf
        for iteration in count():
            buckets = stage(_find_unresolved_buckets(postings))
            is_large = F.col("outsiders") > _LARGE_BUCKET_THRESHOLD
            bucket_pairs = F.when(
                is_large, F.expr("double(members) * outsiders")
            ).otherwise(0)
            [num_pairs] = buckets.agg(F.sum(bucket_pairs)).first()
            if num_pairs is None and components:
                break
            use_pivots = 0 < (num_pairs or 0) <= prev_num_pairs / 2
            is_deferred = is_large & F.lit(use_pivots)

            members = stage(skew_join(postings, buckets, ["rank"]))
            unresolved = members.filter("component <> largest")
            probes = unresolved.filter(~is_deferred)
            if use_pivots:
                probes = stage(
                    probes.unionByName(
                        _select_pivots(unresolved.filter(is_deferred), iteration)
                    )
                )
            edges.append(
                stage(self._verified(self._candidates(probes, members), segments))
            )
            components = connected_components(
                union_all(edges).select("left_set", "right_set")
            )
            if not use_pivots:
                break
            deferred = (
                members.filter(is_deferred).select(*postings.columns).drop("component")
            )
            postings = stage(_with_component(deferred, components))
            prev_num_pairs = num_pairs
            scope.release(buckets, members, probes)
        return components

    def _candidates(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Generate candidate pairs of unconnected sets from the first bucket they share."""
        names = [
            "set_id",
            "size",
            "remaining",
            "previous",
            "unshared",
            "signature",
            "component",
        ]
        left, right = (
            side.select(
                "rank", *(F.col(name).alias(f"{prefix}_{name}") for name in names)
            )
            for side, prefix in ((spread_if_small(members), "a"), (probes, "b"))
        )
        bits = (
            f"bit_count(a_signature[{n}] ^ b_signature[{n}])"
            for n in range(SIGNATURE_WORDS)
        )
        min_difference = f"(a_unshared + b_unshared + {' + '.join(bits)})"
        plus_factor = 100 + self.percent
        minus_factor = 100 - self.percent
        pairs = skew_join(right, left, ["rank"]).filter(
            "a_component <> b_component AND (a_previous <> b_previous OR a_previous < 0)"
            f" AND {plus_factor}L * least(a_remaining, b_remaining) >= {self.percent} * (a_size + b_size)"
            f" AND {plus_factor} * {min_difference} <= {minus_factor} * (a_size + b_size)"
        )
        ordered_pairs = pairs.selectExpr(
            "least(a_set_id, b_set_id) AS left_set",
            "greatest(a_set_id, b_set_id) AS right_set",
            "a_size + b_size AS sizes",
        )
        return stage(ordered_pairs.distinct())

    def _verified(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps and keep the `pairs` that meet the Jaccard threshold."""
        left = segments.toDF("left_set", "fragment", "left_part")
        right = segments.toDF("right_set", "fragment", "right_part")
        _, left = prefilter_join_sides(pairs, left, ["left_set"])
        _, right = prefilter_join_sides(pairs, right, ["right_set"])
        joined = skew_join(
            skew_join(pairs, left, ["left_set"]), right, ["right_set", "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("left_part", "right_part"))
        return (
            joined.groupBy("left_set", "right_set", "sizes")
            .agg(F.sum(partial_overlap).alias("n_common"))
            .selectExpr(
                "left_set", "right_set", "n_common", "sizes - n_common AS n_union"
            )
            .filter(f"100 * n_common >= {self.percent} * n_union")
        )


def _prune_postings(prefixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep postings in buckets that can produce a new pair, and join in their set summaries."""
    is_new = "count(*) > 1 AND (min(previous) < max(previous) OR min(previous) < 0) AS is_new"
    buckets = stage(
        prefixes.groupBy("rank").agg(F.expr(is_new)).filter("is_new").select("rank")
    )
    summaries = sets.selectExpr(
        "set_id", "size - size(ranks) AS unshared", "signature", "set_id AS component"
    )
    return skew_join(prefixes, buckets, ["rank"], "semi").join(summaries, "set_id")


def _find_unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    Each row has the set count (`members`), the `largest` component, and the number of sets outside
    that component (`outsiders`).
    """
    return (
        postings.groupBy("rank", "component")
        .agg(F.count("*").alias("sets"))
        .groupBy("rank")
        .agg(
            F.expr("max(struct(sets, component)).component AS largest"),
            F.expr("sum(sets) AS members"),
            F.expr("sum(sets) - max(sets) AS outsiders"),
        )
        .filter("outsiders > 0")
    )


def _select_pivots(postings: DataFrame, seed: int) -> DataFrame:
    """Select two pivots per bucket.

    One is the set with the fewest rarer shingles, which is likely central. The other is random.
    """
    random_key = F.xxhash64("set_id", F.lit(seed))
    row = F.struct(*postings.columns)
    central = F.min_by(row, F.struct(F.col("size") - F.col("remaining"), random_key))
    pivots = postings.groupBy("rank").agg(
        F.array(central, F.min_by(row, random_key)).alias("leaders")
    )
    return pivots.select(F.inline("leaders"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's set, defaulting to `set_id` for unmatched sets."""
    joined = skew_join(
        df, components.withColumnRenamed("node", "set_id"), ["set_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "set_id"))
