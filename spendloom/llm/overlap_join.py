"""Size-aware overlap join for sets whose prefixes share two tokens (Deng, Tao and Li, 2018).

Small prefixes are joined to each other on their two-element subsets. Large prefixes scan the
posting list of each token and count matches per candidate. The size boundary between the two
strategies is chosen to minimize the total estimated cost.

The input has one row per set: `set_id`, `size`, `tokens` (those shared with other sets, rarest
first) and `others` (for each prefix token, the number of other sets that contain it).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendloom.llm.frames import Columns, map_slices, stored
from spendloom.llm.ragged import Ragged

SUBSET_SIZE = 2

# Long posting lists are joined in square tiles of this side length to bound the work per task.
_TILE_SIDE = 2_000
_PARITY_WORDS = 32


def build_postings(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Build postings for each set's prefix tokens and, for small prefixes, their token pairs.

    Postings with `probes` set search their list for partners; the rest are only indexed. A match
    accounts for `weight` shared tokens. If these are the first tokens two sets share, the remaining
    tokens bound the overlap and hence the maximum partner size, stored as `reach`.
    """
    if boundary is None:
        boundary = choose_size_boundary(_estimate_costs_by_size(sets).collect())
    last_pos = F.size("others") - 1
    is_small = F.size("others") <= boundary
    tokens, size = F.col("tokens"), F.col("size")

    def make_posting(
        list_key: Column, position: Column, is_probe: Column, weight: int
    ) -> Column:
        max_overlap = F.size("tokens") - position + SUBSET_SIZE - 1
        max_size = F.floor(max_overlap.cast("long") * (100 + percent) / percent) - size
        fields = {
            "list": list_key,
            "reach": max_size,
            "probes": is_probe,
            "weight": F.lit(weight),
        }
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    def enumerate_subsets(end: Column) -> Column:
        def make_subset_posting(token: Column) -> Column:
            return make_posting(
                F.xxhash64(token, tokens[end]), end, F.lit(True), SUBSET_SIZE
            )

        return F.transform(F.slice(tokens, 1, end), make_subset_posting)

    positions = F.sequence(F.lit(0), last_pos)
    token_postings = F.transform(
        positions, lambda i: make_posting(tokens[i], i, ~is_small, 1)
    )
    subset_postings = F.flatten(F.transform(positions, enumerate_subsets))
    postings = F.when(is_small, F.concat(token_postings, subset_postings)).otherwise(
        token_postings
    )
    # High when even a set's rarest tokens are common, as is typical of a widely copied original.
    log_freq_sum = F.aggregate(
        "others", F.lit(0.0), lambda acc, count: acc + F.log1p(count)
    )
    scored = sets.withColumn(
        "centrality", log_freq_sum / (size - F.size("tokens") + last_pos + 1)
    )
    return stored(scored.select("set_id", "size", "centrality", F.inline(postings)))


def choose_size_boundary(buckets: list[Row]) -> int:
    """Choose the maximum prefix size for subset enumeration from `_estimate_costs_by_size` rows.

    The cost is postings written plus postings matched. Subset posting lists contain only small
    sets, so their length scales with the fraction of sets that are small.
    """
    total_sets = sum(row.sets for row in buckets)
    costs = {0: 0.0}
    small_sets = write_cost = match_cost = scan_savings = 0.0
    for row in sorted(buckets, key=lambda row: row.largest):
        small_sets = small_sets + row.sets
        write_cost = write_cost + row.subsets
        match_cost = match_cost + row.met_on_subsets
        scan_savings = scan_savings + row.met_by_scanning
        costs[row.largest] = (
            write_cost + match_cost * small_sets / total_sets - scan_savings
        )
    return min(costs, key=costs.get)


def pair_with_centres(postings: DataFrame) -> DataFrame:
    """Pair each set with the `partner` that most often has the top centrality in its lists."""
    centre = F.max(F.struct("centrality", "set_id")).alias("centre")
    centres = stored(
        postings.groupBy("list").agg(centre, F.count("*").alias("n")).where("n > 1")
    )
    votes = (
        postings.where("probes")
        .join(centres, "list")
        .groupBy("set_id", "centre")
        .count()
    )
    partner = F.max(F.struct("count", "centre"))["centre"]["set_id"].alias("partner")
    return (
        votes.where(F.col("centre.set_id") != F.col("set_id"))
        .groupBy("set_id")
        .agg(partner)
    )


def filter_active_postings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the postings that can still match a set in another group, with their `group`."""
    postings = postings.drop("group").join(groups.select("set_id", "group"), "set_id")
    list_stats = postings.groupBy("list").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        ((F.min("group") < F.max("group")) & F.bool_or("probes")).alias("is_open"),
    )
    size_filter = "reach >= least_size AND size <= most_reach"
    joined = postings.join(stored(list_stats.where("is_open")), "list")
    return stored(joined.where(size_filter).select(postings.columns))


def generate_candidate_pairs(
    postings: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Generate candidate pairs from the output of `filter_active_postings`.

    Returns `set_id`, `partner`, `rival` (the partner's group), `weight` and `distance` (a lower
    bound). Every cross-group pair has a posting outside its list's largest group, so that group,
    which may hold a third of the corpus, is never self-joined. Only pairs that pass the size and
    parity bitmap filters are returned.
    """
    list_stats = (
        postings.groupBy("list", "group")
        .count()
        .groupBy("list")
        .agg(
            F.max_by("group", "count").alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    enriched = postings.join(stored(list_stats.where("outsiders > 0")), "list")
    bitmaps = map_slices(
        sets.select("set_id", "size", "tokens"),
        _parity_bitmaps,
        "set_id long, unique long, parity array<long>",
        column="tokens",
    )
    enriched = stored(enriched.join(bitmaps, "set_id"))
    left = _assign_tiles(
        enriched.where("group <> largest"), "outsiders", "members"
    ).alias("ours")
    right = _assign_tiles(enriched, "members", "outsiders").alias("theirs")

    join_keys = ["list", "outsiders", "members"]
    forward = left.where("probes").join(right, join_keys)
    reverse = left.where("NOT probes").join(
        right.where("probes AND group = largest"), join_keys
    )
    # Two probing postings outside the largest group would otherwise produce the same pair twice.
    dedup_filter = "NOT theirs.probes OR theirs.group = theirs.largest OR ours.group < theirs.group"
    forward = forward.where("ours.group <> theirs.group").where(dedup_filter)
    return _prune_candidates(forward, percent).union(
        _prune_candidates(reverse, percent)
    )


def overlapping(met: DataFrame) -> DataFrame:
    """Return the pairs from `generate_candidate_pairs` whose total weight reaches `SUBSET_SIZE`."""
    # Normalize the pair order, which can differ between posting lists.
    min_id = F.least("set_id", "partner")
    max_id = F.greatest("set_id", "partner")
    by_pair = met.groupBy(min_id.alias("set_id"), max_id.alias("partner"))
    pairs = by_pair.agg(F.sum("weight").alias("shared"))
    return pairs.where(F.col("shared") >= SUBSET_SIZE)


def _estimate_costs_by_size(sets: DataFrame) -> DataFrame:
    """Estimate both strategies' costs per 10% prefix size bucket (a few hundred rows at most)."""
    size = F.size("others").cast("double")

    def sum_arrays(terms: Column) -> Column:
        return F.sum(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))

    # A subset's posting list is no longer than that of its rarer token.
    subset_matches = F.transform("others", lambda count, i: count * (size - 1 - i))
    return sets.groupBy(F.ceil(F.log(1.1, size))).agg(
        F.max(F.size("others")).alias("largest"),
        F.count("*").alias("sets"),
        F.sum(size * (size - 1) / 2).alias("subsets"),
        sum_arrays(subset_matches).alias("met_on_subsets"),
        (sum_arrays(F.col("others")) + F.sum(size)).alias("met_by_scanning"),
    )


def _assign_tiles(postings: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
    """Replace both counts with tile ids: hash along `hash_col`, replicate along `explode_col`."""
    n_tiles = {
        side: F.ceil(F.col(side) / _TILE_SIDE) for side in (hash_col, explode_col)
    }
    salted = postings.withColumn(
        hash_col, F.pmod(F.xxhash64("set_id"), n_tiles[hash_col])
    )
    return salted.withColumn(
        explode_col, F.explode(F.sequence(F.lit(0), n_tiles[explode_col] - 1))
    )


def _parity_bitmaps(sets: pa.RecordBatch) -> Columns:
    """Build a parity bitmap for each set by flipping one bit per shared token.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    """
    tokens = Ragged.of_lists(sets["tokens"])
    words = np.zeros(len(tokens) * _PARITY_WORDS, np.int64)
    word_indices = tokens.owners * _PARITY_WORDS + (tokens.values >> 6) % _PARITY_WORDS
    np.bitwise_xor.at(words, word_indices, 1 << (tokens.values & 63))
    return {
        "set_id": sets["set_id"],
        "unique": sets["size"].to_numpy() - tokens.lengths,
        "parity": Ragged(words, np.arange(len(tokens) + 1) * _PARITY_WORDS).to_lists(),
    }


def _prune_candidates(met: DataFrame, percent: int) -> DataFrame:
    bit_counts = [
        f"bit_count(ours.parity[{i}] ^ theirs.parity[{i}])"
        for i in range(_PARITY_WORDS)
    ]
    distance = " + ".join(["ours.unique", "theirs.unique", *bit_counts])
    return (
        met.where("ours.reach >= theirs.size AND theirs.reach >= ours.size")
        .where(
            f"({distance}) * {100 + percent} <= (ours.size + theirs.size) * {100 - percent}"
        )
        .selectExpr(
            "ours.set_id",
            "theirs.set_id AS partner",
            "theirs.group AS rival",
            "ours.weight",
            f"{distance} AS distance",
        )
    )
