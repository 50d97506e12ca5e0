"""An exact n-gram Jaccard self-join using vertical partitioning.

As in Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(2017), pivots split the global shingle order into fragments, and therefore each set into segments.
A pair's overlap is counted per fragment, and the partial counts are summed.

Only pairs that can reach the similarity threshold are verified. They must share a shingle early
enough in both sets to leave sufficient overlap (prefix and positional filters), and their bit
signatures must be close enough (bitmap filter). These filters have no false negatives.

Grouping near-duplicates does not require every edge of the similarity graph. Each set is first
compared with one likely match, which connects even a very large group in linear work. The remaining
candidates are verified afterwards, and only between sets in different components.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from monthmill.llm.documents import (
    WIDE_ROW_PARQUET_OPTIONS,
    document_key,
    join_decisions,
    unpack_row,
)
from monthmill.llm.shingles import (
    SIGNATURE_WORDS,
    summarise_shingle_sets,
    estimate_shingle_frequency,
    rank_shared_shingles,
)
from monthmill.operators.graphs import connected_components
from monthmill.operators.rows import union_by_name
from monthmill.operators.skew import join_lookup
from monthmill.session import (
    ScratchStorage,
    changed_settings,
    materialize,
    materialize_and_aggregate,
)

# Sets that share a shingle are compared in tiles of about this many sets per side.
_TILE_SETS = 1024

# Single-candidate rounds repeat until only this many comparisons remain per prefix shingle, or
# until a round fails to halve the excess.
_FEW_COMPARISONS = 64

# The shingle shuffle is by far the largest, and its files are not needed after ranking.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    Two documents match if the Jaccard similarity of their ``n``-word shingles is at least
    ``percent`` percent. Words are split on ASCII whitespace, with ASCII letters lowercased. The
    global shingle order is split into ``n_fragments`` fragments, which does not affect the result.
    """

    n: int = 5
    percent: int = 75
    n_fragments: int = 8

    def __post_init__(self) -> None:
        if self.n < 1 or self.n_fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have the set ids ``a`` and ``b``, their ``overlap`` and ``jaccard``. The mapping has
    ``doc_id``, ``n_shingles`` and ``set_id``, which is null for a text without words. The number of
    pairs is quadratic in group size; :func:`find_near_duplicate_groups` avoids enumerating them.
    """
    with ScratchStorage() as scratch:
        join = _SimilarityJoin(docs, settings, scratch)
        pairs = materialize(
            join.verify(join.all_candidates(join.contested(join.prefixes)))
        )
    set_id = when(col("size") > 0, col("set_id")).alias("set_id")
    return pairs, join.members.select(
        "key.doc_id", col("size").alias("n_shingles"), set_id
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, its group's minimum id.

    Groups are connected components of the similarity graph. A null text, or one without words, has
    no shingles and matches nothing. Texts are never truncated. Grouping depends only on the text,
    so duplicate rows match and rows that only share an id do not. A row with a null id joins its
    group but is never preferred as the representative. Other columns are ignored, and empty input
    gives an empty result.
    """
    return _with_groups(docs, settings).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the minimum id in each group, and all documents without words.

    If several rows share that document's id and text, the minimum row is kept, so all columns must
    be orderable.
    """
    grouped = _with_groups(docs, settings).filter("size > 0")
    decisions = grouped.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicates = materialize(decisions.filter("NOT stays OR count > 1"))
    deduplicated = join_decisions(
        docs, duplicates.select("key"), document_key(), "anti"
    )
    tied_keys = duplicates.filter("stays").select("key")
    if not tied_keys.isEmpty():
        tied_rows = join_decisions(docs, tied_keys, document_key(), "semi")
        deduplicated = deduplicated.union(tied_rows.groupBy("key").agg(F.min("row")))
    return unpack_row(deduplicated)


def _with_groups(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each document's ``key``, ``size`` and group representative's key (``first``)."""
    with ScratchStorage() as scratch:
        join = _SimilarityJoin(docs, settings, scratch)
        nulls_last = struct(col("key.doc_id").isNull(), "key")
        set_stats = (
            join.members.filter("size > 0")
            .groupBy("set_id")
            .agg(F.min(nulls_last).alias("least"), F.count("*").alias("n_copies"))
            .join(join.components(), "set_id", "left")
            .filter("n_copies > 1 OR component IS NOT NULL")
            .withColumn("component", coalesce("component", "set_id"))
        )
        set_stats = scratch.store(set_stats)
        representatives = set_stats.groupBy("component").agg(
            F.min("least").key.alias("first")
        )
        set_groups = join_lookup(
            set_stats, representatives, "component", member="set_id"
        )
        set_groups = materialize(set_groups.select("set_id", "first"))
    grouped = join_lookup(join.members, set_groups, "set_id", member="key", how="left")
    return grouped.select("key", "size", coalesce("first", "key").alias("first"))


class _SimilarityJoin:
    """State and stages of the self-join over distinct, globally ordered shingle sets."""

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, scratch: ScratchStorage
    ) -> None:
        self.settings, self.scratch = settings, scratch
        summaries = summarise_shingle_sets(docs, settings.n)
        self.members, n_shingles = materialize_and_aggregate(summaries, F.sum("size"))

        sets = rank_shared_shingles(
            docs, self.members, settings.n, n_shingles, settings.percent
        )
        with changed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self.sets = scratch.store(
                sets.withColumn("n_shared", F.size("ranks")), WIDE_ROW_PARQUET_OPTIONS
            )

        # Prefix filter: to reach the minimum overlap, a match must share a shingle in the prefix.
        min_overlap = expr(f"({settings.percent} * size + 99) div 100")
        prefix = F.slice("ranks", 1, (col("n_shared") - min_overlap + 1).cast("int"))
        self.prefixes = self.sets.select(
            "*", posexplode(prefix).alias("place", "rank")
        ).select(
            *("rank", "set_id", "size", "n_shared"),
            (col("n_shared") - col("place")).alias("remaining"),
            col("set_id").alias("component"),
        )
        self.pivots = self._pivots()

    def _pivots(self) -> list[int]:
        """Return ranks that split the order into fragments with roughly equal occurrence counts."""
        quantiles = (
            np.arange(1, self.settings.n_fragments + 1) / self.settings.n_fragments
        )
        sampled_rank = get("ranks", pmod("set_id", "n_shared").cast("int"))
        ends = self.sets.agg(
            percentile_approx(sampled_rank, quantiles.tolist())
        ).first()[0] or [0]
        return [0, *ends[:-1], np.iinfo(np.int64).max]

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the distinct pairs ``a``, ``b`` whose summed fragment overlaps meet the threshold.

        A hot set's pairs are spread across its fragments, and further by adaptive query execution.
        """
        fragment_filters = ", ".join(
            f"filter(ranks, rank -> rank >= {low} AND rank < {high})"
            for low, high in pairwise(self.pivots)
        )
        segments = f"posexplode(array({fragment_filters}))"
        left = pairs.join(self.sets, col("a") == col("set_id")).selectExpr(
            "a", "b", "size AS size_a", f"{segments} AS (fragment, segment_a)"
        )
        right = self.sets.selectExpr(
            "set_id AS b", "size AS size_b", f"{segments} AS (fragment, segment_b)"
        )
        joined = left.filter("size(segment_a) > 0").join(right, ["b", "fragment"])
        overlap = F.size(array_intersect("segment_a", "segment_b"))
        totals = joined.groupBy("a", "b", "size_a", "size_b").agg(
            F.sum(overlap).alias("overlap")
        )
        matches = totals.filter(
            self.settings.links(*map(col, ("overlap", "size_a", "size_b")))
        )
        jaccard = expr("overlap / (size_a + size_b - overlap)").alias("jaccard")
        return matches.select("a", "b", "overlap", jaccard)

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``set_id`` with at least one match."""
        postings = self.prefixes
        edges = []
        max_excess = inf
        for attempt in count():
            new_edges = self.verify(self.likely_partners(postings, attempt)).select(
                "a", "b"
            )
            new_edges, n_new_edges = self.scratch.store_and_measure(
                new_edges, F.count("*")
            )
            edges.append(new_edges)

            # Sets that match the same leader are connected, which usually suffices as a labelling.
            labels = (
                connected_components(union_by_name(edges)) if attempt else new_edges
            )
            relabelled = (
                postings.drop("component")
                .join(labels.toDF("set_id", "component"), "set_id", "left")
                .withColumn("component", coalesce("component", "set_id"))
            )
            excess = F.sum(col("n_outsiders") - _FEW_COMPARISONS)
            unresolved, excess = self.scratch.store_and_measure(
                self.contested(relabelled), excess
            )
            if not (n_new_edges and 0 < excess <= max_excess):
                break
            postings = unresolved.select(*self.prefixes.columns)
            max_excess = excess / 2

        edges.append(self.verify(self.all_candidates(unresolved)).select("a", "b"))
        return connected_components(union_by_name(edges)).toDF("set_id", "component")

    def likely_partners(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Pick at most one candidate per set: the best prefix shingle leader in another component.

        On the first attempt, a shingle's leader is the set containing it with the fewest unshared
        shingles. That is the original of a near-duplicate group, if present. Later attempts choose
        leaders at random.
        """
        priority = shiftrightunsigned(xxhash64(lit(attempt), "set_id"), 32)
        if not attempt:
            priority += shiftleft(col("size") - col("n_shared"), 32)
        leader_cols = ("set_id", "size", "remaining", "component")
        leaders = postings.groupBy("rank").agg(
            F.min(priority).alias("priority"),
            *(min_by(name, priority).alias(f"leader_{name}") for name in leader_cols),
        )
        max_overlap = least("remaining", "leader_remaining")
        candidates = (
            _salted_join_on_rank(postings, leaders)
            .filter("component != leader_component")
            .filter(self.settings.links(max_overlap, col("size"), col("leader_size")))
        )
        return (
            candidates.groupBy("set_id")
            .agg(min_by("leader_set_id", "priority"))
            .toDF("a", "b")
        )

    def contested(self, postings: DataFrame) -> DataFrame:
        """Return the postings whose shingle could still connect two components.

        Adds per-shingle statistics: the number of sets (``n_holders``), the most common component
        among them (``main``), and the number of sets outside that component (``n_outsiders``).
        """
        component_stats = postings.groupBy("rank", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("rank").agg(
            F.sum("n").alias("n_holders"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
            F.max(struct("n", "component")).component.alias("main"),
            F.min("size").alias("least_size"),
        )
        can_match = self.settings.links(*map(col, ("remaining", "size", "least_size")))
        return _salted_join_on_rank(
            postings, shingle_stats.filter("n_outsiders > 0")
        ).filter(can_match)

    def all_candidates(self, postings: DataFrame) -> DataFrame:
        """Generate all cross-component candidate pairs that pass the filters.

        Expects the output of :meth:`contested`. At least one set in each pair is outside the
        ``main`` component, so that component is never joined with itself.
        """
        with_signatures = postings.join(
            self.sets.select("set_id", "signature"), "set_id"
        )
        set_struct = struct(
            "set_id", "size", "n_shared", "remaining", "component", "signature"
        )
        n_rows = expr(f"n_outsiders div {_TILE_SETS} + 1")
        n_columns = expr(f"n_holders div {_TILE_SETS} + 1")
        left = with_signatures.filter("component != main").select(
            "rank",
            pmod("set_id", n_rows).alias("row"),
            explode(sequence(lit(0), n_columns - 1)).alias("column"),
            set_struct.alias("a"),
        )
        right = with_signatures.select(
            "rank",
            explode(sequence(lit(0), n_rows - 1)).alias("row"),
            pmod("set_id", n_columns).alias("column"),
            set_struct.alias("b"),
            "main",
        )
        # Each differing signature bit implies a shared shingle present in only one of the two sets.
        hamming_distance = " + ".join(
            f"bit_count(a.signature[{word}] ^ b.signature[{word}])"
            for word in range(SIGNATURE_WORDS)
        )
        max_overlap = expr(f"(a.n_shared + b.n_shared - ({hamming_distance})) div 2")
        sizes = col("a.size"), col("b.size")
        pairs = (
            left.join(right, ["rank", "row", "column"])
            .filter("b.component = main OR a.component < b.component")
            .filter(self.settings.links(least("a.remaining", "b.remaining"), *sizes))
            .filter(self.settings.links(max_overlap, *sizes))
        )
        id_cols = "a.set_id", "b.set_id"
        return pairs.select(
            least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
        ).distinct()


def _salted_join_on_rank(postings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join postings to a lookup with one row per ``rank``, salting by shingle frequency."""
    n_salts = ceil(estimate_shingle_frequency("rank") / _TILE_SETS)
    salted = postings.withColumn("salt", pmod("set_id", n_salts))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, ["rank", "salt"]).drop("salt")
