"""Exact n-gram Jaccard self-join and near-duplicate clustering.

Identical shingle sets are deduplicated before the join. With shingles sorted by ascending
frequency, similar sets must share at least two shingles in their prefixes. The size-aware
`overlap_join` generates these candidate pairs, and each is verified against the full sets.

A near-duplicate group may hold a third of the corpus, with far too many edges to materialize.
Groups are therefore merged in stages: each set is compared with the most central set in its posting
lists, then with the nearest set in each other group, and finally with all sets still in other
groups. Edges within a group cannot change the components, so the result stays exact.

Null or blank texts have empty sets and match nothing. Rows that share an id are treated as separate
documents. A row with a null id can still connect others; the component id ignores null ids.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import semi_join_keys, row_key, stored, anti_join_keys
from spendloom.llm.overlap_join import (
    SUBSET_SIZE,
    build_postings,
    generate_candidate_pairs,
    filter_active_postings,
    overlapping,
    pair_with_centres,
)
from spendloom.llm.shingles import Shingler
from spendloom.operators.components import connected_components


class SimilarityGraph(NamedTuple):
    """`members` maps each `doc_id` to its set `digest`; `pairs` has edges between distinct sets."""

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches shingle sets whose Jaccard similarity is at least `percent` percent.

    `boundary` sets the largest prefix size for subset enumeration. It affects only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError(
                "percent must be over 50, or similar sets need not share two shingles"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (its minimum id) and `component_size`."""
        members = self._members(docs)
        groups = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
        return members.join(stored(groups), "group").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            "component_id",
            "component_size",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping a single copy of the lowest-id row in each component."""
        members = self._members(docs).where(F.col("size") > 0)
        first_key = F.min_by(
            "key", F.struct(F.isnull("doc_id"), "doc_id", "key")
        ).alias("first")
        joined = members.join(stored(members.groupBy("group").agg(first_key)), "group")
        key_counts = joined.groupBy(
            "key", (F.col("key") == F.col("first")).alias("stays")
        ).count()
        duplicate_keys = stored(key_counts.where("NOT stays OR count > 1"))
        retained = anti_join_keys(docs, duplicate_keys)
        repeated_keys = duplicate_keys.where("stays")
        if repeated_keys.isEmpty():
            return retained
        copies = semi_join_keys(docs, repeated_keys).groupBy(row_key(docs))
        return retained.union(
            copies.agg(F.first(F.struct(docs["*"])).alias("row")).select("row.*")
        )

    def links(self, docs: DataFrame) -> SimilarityGraph:
        """Build the graph, listing each edge once as (`digest`, `partner_digest`, `similarity`).

        The edge count is quadratic in near-duplicate group size, a cost that `components` avoids.
        """
        summaries, groups, sets = self._prepared(docs)
        postings = filter_active_postings(
            build_postings(sets, self.percent, self.boundary), groups
        )
        matches = self._verified(
            overlapping(generate_candidate_pairs(postings, sets, self.percent)), sets
        )
        digests = groups.select("set_id", "digest")
        partner_digests = digests.toDF("partner", "partner_digest")
        pairs = matches.join(digests, "set_id").join(partner_digests, "partner")
        return SimilarityGraph(
            summaries.where(F.col("size") > 0).select("doc_id", "digest"),
            pairs.select("digest", "partner_digest", "similarity"),
        )

    def _members(self, docs: DataFrame) -> DataFrame:
        """Assign every row to a group and return (`key`, `doc_id`, `size`, `group`)."""
        summaries, groups, sets = self._prepared(docs)
        postings = build_postings(sets, self.percent, self.boundary)
        groups = _merge_linked_groups(
            groups, self._verified(pair_with_centres(postings), sets)
        )
        for select_pairs in (_nearest_partner_per_group, overlapping):
            postings = filter_active_postings(postings, groups)
            if postings.isEmpty():
                break
            pairs = stored(
                select_pairs(generate_candidate_pairs(postings, sets, self.percent))
            )
            if pairs.isEmpty():
                break
            groups = _merge_linked_groups(groups, self._verified(pairs, sets))

        # Each set with no possible match forms its own group, as does each empty set.
        unmatched_digest = F.when(F.col("group").isNull(), F.col("digest"))
        group_id = F.when(F.col("size") == 0, F.col("row")).otherwise(F.col("group"))
        group = F.struct(
            group_id.alias("number"), unmatched_digest.alias("digest")
        ).alias("group")
        members = summaries.join(groups, "digest", "left")
        return stored(members.select("key", "doc_id", "size", group))

    def _prepared(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return row summaries, an initial group per candidate set, and the sets to join.

        Tokens unique to one set sort first. They cannot match, so they are dropped.
        """
        shingler = Shingler(self.shingle_words, self.percent)
        summaries = shingler.summarize(docs)
        candidate_sets = shingler.linkable(docs, summaries)
        postings = candidate_sets.select(
            "set_id", "size", F.explode("tokens").alias("token")
        )
        other_set_count = (F.count("*") - 1).alias("others")
        counts = stored(
            postings.groupBy("token").agg(other_set_count).where(F.col("others") > 0)
        )
        prefix_size = (
            F.size("shared") - F.ceil(F.col("size") * self.percent / 100) + SUBSET_SIZE
        )
        sets = (
            postings.join(counts, "token")
            # Repartition first: partial aggregation of collect_list would not shrink the shuffle.
            .repartition("set_id")
            .groupBy("set_id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("others", "token"))).alias(
                    "shared"
                )
            )
            .where(shingler.can_reach(F.size("shared"), F.col("size")))
            .withColumn("tokens", F.col("shared.token"))
            .withColumn("others", F.slice("shared.others", 1, prefix_size.cast("int")))
        )
        groups = candidate_sets.select(
            "set_id", "digest", F.col("set_id").alias("group")
        )
        return summaries, groups, stored(sets.drop("shared"))

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return (`set_id`, `partner`, `similarity`) for pairs that meet the Jaccard threshold."""
        left = sets.select("set_id", "size", "tokens")
        right = left.toDF("partner", "partner_size", "partner_tokens")
        overlap = F.size(F.array_intersect("tokens", "partner_tokens")).cast("long")
        joined = (
            pairs.select("set_id", "partner")
            .join(left, "set_id")
            .join(right, "partner")
        )
        union = F.col("size") + F.col("partner_size") - overlap
        counts = joined.select(
            "set_id", "partner", overlap.alias("shared"), union.alias("united")
        )
        matches = stored(counts).where(f"100 * shared >= {self.percent} * united")
        return matches.selectExpr("set_id", "partner", "shared / united AS similarity")


def _nearest_partner_per_group(met: DataFrame) -> DataFrame:
    return met.groupBy("set_id", "rival").agg(
        F.min_by("partner", "distance").alias("partner")
    )


def _merge_linked_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups that are connected by `links`."""
    if links.isEmpty():
        return groups
    partner_groups = groups.select(
        F.col("set_id").alias("partner"), F.col("group").alias("other")
    )
    edges = links.join(groups, "set_id").join(partner_groups, "partner")
    roots = connected_components(edges, "group", "other")
    joined = groups.join(roots, F.col("group") == F.col("node"), "left")
    return stored(
        joined.select("set_id", "digest", F.coalesce("root", "group").alias("group"))
    )
