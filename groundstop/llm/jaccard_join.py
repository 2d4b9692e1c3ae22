"""Exact Jaccard self-join on word shingles using adaptive prefix filtering.

Shingles are ordered by ascending frequency. If two sets need an overlap of ``o`` to match, their first common
shingle comes before the last ``o - 1`` of each, that is, in their *prefixes*. Extending both prefixes by ``m - 1``
shingles guarantees ``m`` in common. A longer prefix costs more to probe but leaves fewer candidates to verify, so
``m`` is chosen per document to minimise the estimated total cost. Candidates are never capped or sampled.

Identical sets are deduplicated to one representative before the join. Sets are compared by their weighted tokens
(see ``shingles``), so verification does not read or shuffle any text.
"""

import math
from fractions import Fraction
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.functions.numbers import total
from groundstop.llm.components import ConnectedComponents
from groundstop.llm.corpus import KeyedDocuments, doc_id_sort_key, store_lookup
from groundstop.llm.shingles import (
    HOT_DOC_FREQUENCY,
    shingle_set_summary,
    find_shared_tokens,
)
from groundstop.operators.joins import Lookup, join_in_tiles
from groundstop.session import shuffle_partitions
from groundstop.storage import materialize

# Options for the number of shared prefix shingles a document requires of its candidates.
MATCH_CHOICES = (1, 2, 4, 8, 16)
# Prefix token buckets with more documents than this are first linked to a hub, avoiding most pairwise comparisons.
LARGE_BUCKET_THRESHOLD = 32
_PAIRS_PER_TASK = 1_000


class JaccardJoin:
    """Find pairs in ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each set holds the distinct sequences of ``width`` words, split on ASCII whitespace, with A to Z lowercased. A
    shorter text forms one shingle. Null or blank text has an empty set and matches nothing. The threshold is
    inclusive. Rows with null or duplicate ids are each compared by their own text.

    ``large_bucket_threshold`` and ``hot_doc_frequency`` affect only the execution plan.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
        hot_doc_frequency: int = HOT_DOC_FREQUENCY,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise InvalidSetting(
                f"Need a threshold in (0, 1] and a width of 1 or more, not {threshold} and {width}"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._crowd = large_bucket_threshold
        self._docs = KeyedDocuments.of(docs)

        texts = self._docs.rows.select("key", "row.doc_id", "row.text")
        observation = Observation()
        sets = texts.select(
            "key", "doc_id", shingle_set_summary("text", width).alias("set")
        ).select("key", "doc_id", "set.*")
        sets = materialize(
            sets.observe(observation, total("size").alias("postings")), "shingle-sets"
        )
        self._members = materialize(_with_representatives(sets), "members")

        tokens = find_shared_tokens(
            texts, width, observation.get["postings"], hot_doc_frequency
        )
        self._tokens = materialize(self._ranked(tokens), "ranked-tokens")

    def membership(self) -> DataFrame:
        """Return each document's doc_id, n_shingles and the ``representative`` key of its shingle set.

        When ids are unique, the representative is the smallest id among the rows with that set.
        """
        return self._members.selectExpr(
            "doc_id", "size AS n_shingles", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as (a, b, overlap, similarity), with a < b.

        The pair count is quadratic in the size of a near-duplicate cluster; ``groups`` avoids enumerating them.
        """
        return self._verified(
            self._candidates(
                self._prefixes().selectExpr("*", "key AS root", "false AS inside")
            )
        )

    def groups(self) -> DataFrame:
        """Return each document's doc_id, n_shingles, component_id and component_size.

        Matching pairs form connected components. A component's id is its smallest doc_id, or null if all are null.
        """
        return self._grouped.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(rows, 1) AS component_size",
        )

    def one_of_each_group(self) -> DataFrame:
        """Deduplicate the input to one row per component, keeping the smallest doc_id and all input columns."""
        duplicate_keys = store_lookup(
            self._grouped.where("key != first.key").select("key").distinct()
        )
        return duplicate_keys.join(
            self._docs.distinct(), ["key"], [], "left_anti"
        ).select("row.*")

    @cached_property
    def _grouped(self) -> DataFrame:
        """Members labelled by component, with the size (``rows``) and ``first`` member of multi-row components."""
        members = materialize(
            self._components().label(self._members, "representative", "root", ["key"]),
            "grouped",
        )
        groups = members.groupBy("root").agg(
            F.count("*").alias("rows"),
            F.min(doc_id_sort_key("doc_id", "key")).alias("first"),
        )
        return store_lookup(groups.where("rows > 1")).join(
            members, ["root"], ["key"], "left"
        )

    def _overlap_needed(
        self, size_col: str, other_size_col: str | None = None
    ) -> Column:
        """Return the minimum overlap for sets of these sizes to match, or its lower bound given only one size."""
        if other_size_col is None:
            overlap_ratio = self._threshold
            total_size = F.col(size_col)
        else:
            overlap_ratio = self._threshold / (1 + self._threshold)
            total_size = F.col(size_col) + F.col(other_size_col)
        return F.call_function(
            "div",
            total_size * overlap_ratio.numerator + overlap_ratio.denominator - 1,
            F.lit(overlap_ratio.denominator),
        )

    def _ranked(self, tokens: DataFrame) -> DataFrame:
        """Rank the tokens of each representative that has enough shared shingles for a match to be possible.

        ``rest`` counts the shingles in this and all later tokens, ``shared`` counts those in all tokens, and
        ``matches`` is the prefix overlap chosen for the document. Each document containing a prefix token costs one
        lookup. A candidate needs ``matches`` shingles, so a token yields at most ``weight / matches`` candidates
        per such document, and verifying one costs a few lookups plus a pass over the tokens. Costs assume the
        common case of equally sized sets, so that a document just outside a large bucket does not extend its prefix
        into that bucket.
        """
        sets = (
            self._members.where("key = representative")
            .select("key", "size", "copies")
            .distinct()
        )
        doc_window = Window.partitionBy("key")
        suffix_window = doc_window.orderBy(
            F.desc("hot"), F.desc("holders"), F.desc("token")
        )
        ranked = (
            tokens.join(sets, "key")
            .where("hot OR holders > copies")
            .withColumn("rest", F.sum("weight").over(suffix_window))
            .withColumns(
                {
                    "shared": F.sum("weight").over(doc_window),
                    "verifying": 4 + F.count("*").over(doc_window) / 8,
                }
            )
            .where(F.col("shared") >= self._overlap_needed("size"))
        )
        min_overlap = self._overlap_needed("size", "size")

        def estimate_cost(matches: int) -> Column:
            token_cost = F.expr(
                f"holders * (1 + verifying * least(weight, {matches}) / {matches})"
            )
            prefix_cost = F.sum(
                F.when(F.col("rest") + matches > min_overlap, F.ceil(token_cost))
            ).over(doc_window)
            return F.struct(prefix_cost.alias("cost"), F.lit(matches).alias("matches"))

        with_matches = ranked.withColumn(
            "matches", F.least(*map(estimate_cost, MATCH_CHOICES))["matches"]
        )
        # A token flips at most ``weight`` bits, so the Hamming distance is a lower bound on the symmetric difference.
        token_mask = F.expr(
            "shiftleft(shiftleft(1L, int(least(weight, 32))) - 1, int(pmod(token, 64)))"
        )
        bitmap = F.bit_xor(token_mask).over(doc_window).alias("bitmap")
        return with_matches.select(
            "key", "token", "weight", "rest", "size", "shared", "matches", bitmap
        )

    def _prefixes(self) -> DataFrame:
        return self._tokens.where(
            F.col("rest") + F.col("matches") > self._overlap_needed("size")
        )

    def _components(self) -> ConnectedComponents:
        """Build connected components, comparing only documents that are not yet known to be connected.

        Documents in each large prefix token bucket are compared with one hub member, which connects a cluster of
        near-duplicates in linear time. This repeats until progress slows, then the join handles the remaining pairs.
        """
        components = ConnectedComponents()
        prev_unresolved_count = math.inf
        prefixes = self._prefixes().selectExpr("*", "key AS root", "false AS inside")
        for attempt in count():
            hubs, unresolved_count = self._hubs(prefixes, attempt)
            if not unresolved_count or (
                attempt > 1 and unresolved_count > prev_unresolved_count / 2
            ):
                break
            hub_pairs = hubs.join(prefixes, ["token"], ["key"]).where(
                "root != hub.root"
            )
            components.add(
                self._verified(
                    hub_pairs.selectExpr("key AS a", "hub.key AS b").distinct()
                )
            )
            prefixes = self._with_majorities(components)
            prev_unresolved_count = unresolved_count
        components.add(self._verified(self._candidates(prefixes)))
        return components

    def _hubs(self, prefixes: DataFrame, attempt: int) -> tuple[Lookup, int]:
        """Return a hub document for each large token bucket, and the total size of those buckets.

        The first attempt picks the document with the lowest fraction of unshared shingles. Later attempts pick
        pseudorandomly in case that was a poor hub.
        """
        unshared_fraction = F.lit(0) if attempt else 1 - F.col("shared") / F.col("size")
        sort_key = F.struct(unshared_fraction, F.xxhash64("key", F.lit(attempt)))
        buckets = prefixes.where("NOT inside").groupBy("token")
        hubs = buckets.agg(
            F.count("*").alias("crowd"),
            F.min_by(F.struct("key", "root"), sort_key).alias("hub"),
        )
        hub_lookup = store_lookup(hubs.where(F.col("crowd") > self._crowd))
        return (
            hub_lookup,
            hub_lookup.count and hub_lookup.rows.agg(F.sum("crowd")).first()[0],
        )

    def _with_majorities(self, components: ConnectedComponents) -> DataFrame:
        """Label prefix tokens with their document's ``root``; ``inside`` flags each token's most frequent root."""
        prefixes = components.label(self._prefixes(), "key", "root", [])
        root_counts = prefixes.groupBy("token", "root").count().where("count > 1")
        majority_roots = root_counts.groupBy("token").agg(
            F.max(F.struct("count", "root"))["root"].alias("majority")
        )
        joined = store_lookup(majority_roots).join(prefixes, ["token"], ["key"], "left")
        return materialize(
            joined.withColumn("inside", F.expr("root <=> majority")).drop("majority"),
            "prefixes",
        )

    def _candidates(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs (a, b) with different roots and sufficient prefix overlap.

        Knowing both set sizes tightens the prefixes for each pair: the later a token, the smaller the maximum set
        size it can still match (``reach``). Documents are therefore indexed by token and size, and each probes only
        compatible sizes, so one just outside a large cluster is never joined with its members. A bitmap filter
        prunes most pairs among variants that are similar but below the threshold.
        """
        overlap_ratio = self._threshold / (1 + self._threshold)
        max_size_expr = f"least(shared, rest + matches - 1) * {overlap_ratio.denominator} DIV {overlap_ratio.numerator} - size"
        entries = prefixes.withColumn("reach", F.expr(max_size_expr))
        size_buckets = entries.groupBy("token", "size").agg(
            F.max("reach").alias("reach")
        )
        size_index = store_lookup(
            size_buckets.groupBy("token").agg(
                F.collect_list(F.struct("size", "reach")).alias("filed")
            )
        )
        compatible_sizes = F.expr(
            "explode(filter(filed, shelf -> shelf.size <= reach AND size <= shelf.reach).size)"
        )
        probes = (
            size_index.join(entries.where("NOT inside"), ["token"], ["key"])
            .withColumn("shelf", compatible_sizes)
            .drop("filed")
        )
        postings = prefixes.select(
            "token", F.col("size").alias("shelf"), F.struct("*").alias("other")
        )
        min_overlap = self._overlap_needed("size", "other.size")
        min_prefix_overlap = F.least("matches", "other.matches", min_overlap)
        return (
            join_in_tiles(
                materialize(probes, "probes"),
                postings,
                ["token", "shelf"],
                ["key"],
                ["other.key"],
            )
            .where("root != other.root AND (other.inside OR key < other.key)")
            .where(
                (F.least("shared", "other.shared") >= min_overlap)
                & (F.least("rest", "other.rest") + min_prefix_overlap > min_overlap)
            )
            .where(
                F.expr("shared + other.shared - bit_count(bitmap ^ other.bitmap)")
                >= 2 * min_overlap
            )
            .groupBy(
                F.least("key", "other.key").alias("a"),
                F.greatest("key", "other.key").alias("b"),
            )
            .agg((F.sum("weight") >= F.min(min_prefix_overlap)).alias("enough"))
            .where("enough")
            .select("a", "b")
        )

    @cached_property
    def _profiles(self) -> Lookup:
        weights = F.map_from_entries(F.collect_list(F.struct("token", "weight")))
        return store_lookup(
            self._tokens.groupBy("key").agg(
                F.min("size").alias("size"), weights.alias("weights")
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the ``candidates`` (a, b) that meet the threshold, with their materialized overlap and similarity."""
        candidate_lookup = store_lookup(candidates)
        # Pairs are small but expensive to verify, so size partitions by pair count rather than bytes.
        n_partitions = min(
            candidate_lookup.count // _PAIRS_PER_TASK + 1,
            shuffle_partitions(candidates.sparkSession),
        )
        pairs = candidate_lookup.rows.repartition(n_partitions)
        for side in "ab":
            pairs = self._profiles.renamed(
                side, f"{side}_size", f"{side}_weights"
            ).join(pairs, [side], ["a", "b"])
        shared_weights = F.map_values(
            F.map_zip_with(
                "a_weights", "b_weights", lambda _, a, b: F.when(a == b, a).otherwise(0)
            )
        )
        overlap = F.aggregate(
            shared_weights, F.lit(0).cast("long"), lambda acc, weight: acc + weight
        )
        overlaps = pairs.select("a", "b", "a_size", "b_size", overlap.alias("overlap"))
        return (
            materialize(overlaps, "overlaps")
            .where(F.col("overlap") >= self._overlap_needed("a_size", "b_size"))
            .selectExpr(
                "a",
                "b",
                "overlap",
                "overlap / (a_size + b_size - overlap) AS similarity",
            )
        )


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Add the smallest key (``representative``) and distinct key count (``copies``) for each row's shingle set."""
    by_digest = sets.where("size > 0").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("key").alias("least"), F.count_distinct("key").alias("keys")
    )
    return (
        store_lookup(digest_stats.where("keys > 1"))
        .join(sets, ["digest"], ["key"], "left")
        .selectExpr(
            "key",
            "doc_id",
            "size",
            "coalesce(least, key) AS representative",
            "coalesce(keys, 1) AS copies",
        )
    )
