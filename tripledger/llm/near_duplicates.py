"""Near-duplicate document detection using bottom-k MinHash sketches.

Each document is represented as a set of word shingles, with ASCII letters lowercased. Two documents are linked if their
Jaccard similarity meets a threshold, and each connected component is a group. No step enumerates a group's pairs:

1. Documents with identical shingle sets are deduplicated to one representative. Later steps use only representatives.
2. An inverted index maps each sketch value to a posting list. Linked documents share many values, so each only needs
   its shortest lists (prefix filtering). This avoids the long boilerplate lists unless it is mostly boilerplate.
3. Posting lists with the same minimum id are merged into a candidate *bucket*, and large buckets are split into blocks.
   Per block, ``bottom_k`` counts overlaps, estimates similarity from union sketches, and verifies links on full sets.
4. Two *pivots* are replicated to every block of a bucket, which already connects large clusters of near duplicates.
   Any unconnected documents are then compared across blocks, unless an exact similarity bound rules out a link.
5. The resulting links are merged into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.columns import column, quote_identifier
from tripledger.llm.arrays import lengths_to_offsets, to_list_array, to_struct_array
from tripledger.llm.bottom_k import (
    SimilarityConfig,
    cluster_block,
    compute_shingle_sets,
)
from tripledger.llm.tasks import (
    apply_to_groups,
    broadcast_if_small,
    select_id_and_text,
    batched_udf,
    iter_batch_slices,
    to_valid_text,
)
from tripledger.operators.components import connected_components
from tripledger.operators.hot_keys import join_lookup
from tripledger.scratch import materialize

BLOCK_SHINGLES = 1 << 20

# Each document counts as at least 1/_BLOCK_DOCUMENTS of a block, since a block's cost is quadratic in its documents.
_BLOCK_DOCUMENTS = 512

# The most typical document is often the source of the others. A random one is likely to be in the largest cluster.
_PIVOT_STRATEGIES = ("typical", "random")


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    The component id is the minimum id in the group, and that document is kept. Null or blank text has no shingles and
    is never linked. Rows that share an id count as one document, linked through any of its texts. Rows with a null
    id are never linked either; they are kept, with a null component id. ``block_shingles`` bounds per-task memory
    and does not affect the result.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "id", F.col("id").cast("long")
    )
    sketch_udf = batched_udf(
        docs.sparkSession,
        partial(_sketch, rule=rule),
        "size long, digest binary, sketch array<long>",
    )
    sketches = materialize(
        texts.select("id", sketch_udf("text").alias("set")).select("id", "set.*")
    )

    linkable = sketches.filter("id IS NOT NULL AND size > 0")
    min_id_record = F.min(F.struct("id", "size", "sketch")).alias("first")
    representatives = materialize(
        linkable.groupBy("digest").agg(min_id_record).select("digest", "first.*")
    )
    roots = representatives.select("digest", F.col("id").alias("root"))
    exact_links = join_lookup(
        linkable.select("id", "digest"), roots, ["digest"], "inner"
    ).select("id", "root")

    links = exact_links.unionByName(
        _BucketLinker(rule, block_shingles).links(
            texts, _build_candidate_buckets(representatives, rule)
        )
    )
    components = connected_components(links, "id", "root").withColumnRenamed(
        "node", "id"
    )
    return sketches.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one with the longest text is kept. Remaining ties are broken by the text and
    then by the whole row as JSON, so the result is deterministic across task retries.
    """
    groups = find_near_duplicate_groups(
        select_id_and_text(docs, id_column, text_column), rule, id_column="id"
    )
    id_counts = groups.filter("id IS NOT NULL").groupBy("id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("id", "kept")
    )

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids), docs[quote_identifier(id_column)] == ids["id"], how
        )

    unique_docs = join_on_id(duplicate_ids, "left_anti")
    repeated_kept_ids = duplicate_ids.filter("kept")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    grouped_by_id = join_on_id(repeated_kept_ids, "left_semi").groupBy(
        column(id_column).alias("id")
    )
    text = to_valid_text(text_column)
    row = F.struct("*")
    best_row = F.min_by(row, F.struct(-F.length(text), text, F.to_json(row))).alias(
        "row"
    )
    return unique_docs.union(grouped_by_id.agg(best_row).select("row.*"))


def _sketch(texts: pa.Array, rule: SimilarityConfig) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, rule.shingle_words)
    return to_struct_array(
        size=np.array([len(shingles) for shingles in shingle_sets]),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        ),
        sketch=_to_arrow_lists(
            [shingles[: rule.sketch_size] for shingles in shingle_sets]
        ),
    )


def _compute_shingles(texts: pa.Array, rule: SimilarityConfig) -> pa.Array:
    return _to_arrow_lists(compute_shingle_sets(texts, rule.shingle_words))


def _to_arrow_lists(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        lengths_to_offsets(np.array([len(values) for values in arrays])),
    )


def _build_candidate_buckets(
    representatives: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each document's candidate buckets, keyed by ``leader``, and its count of ``unique`` sketch values.

    Uses prefix filtering: if two sketches share t values, the rarest is followed by t - 1 more in both. A document's
    t - 1 longest posting lists can therefore be skipped, and a document that shares fewer than t values has no links.
    """
    postings = representatives.select(
        "id", "size", F.hash("digest").alias("set"), F.explode("sketch").alias("value")
    )
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("id").alias("leader")
    )
    shared_postings = join_lookup(
        postings, materialize(posting_stats.filter("length > 1")), ["value"], "inner"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "value", "leader")))
    doc_leaders = shared_postings.groupBy("id", "size", "set").agg(
        rarest_first["leader"].alias("leaders")
    )

    required_overlap = F.least(
        F.ceil(F.col("size") * rule.min_percent / 100), F.lit(rule.min_overlap)
    ).cast("int")
    prefix = F.slice(
        "leaders", 1, F.greatest(F.size("leaders") - required_overlap + 1, F.lit(0))
    )
    n_unique = F.least("size", F.lit(rule.sketch_size)) - F.size("leaders")
    leader = F.explode(F.array_distinct(prefix)).alias("leader")
    return materialize(
        doc_leaders.select("id", "size", n_unique.alias("unique"), leader)
    )


class _BucketLinker:
    """Finds near-duplicate links within candidate buckets, processing them in blocks of bounded size."""

    def __init__(self, rule: SimilarityConfig, block_shingles: int):
        self._rule = rule
        self._block_shingles = block_shingles

    def links(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return (``id``, ``root``) edges that connect the near duplicates within each bucket."""
        candidate_texts = materialize(_select_member_texts(members, texts).distinct())
        block_links = materialize(self._within_blocks(members, candidate_texts))
        count_exprs = (
            F.count_if(~F.col(pivot)).alias(f"apart_from_{pivot}")
            for pivot in _PIVOT_STRATEGIES
        )
        unlinked_counts = (
            block_links.filter("blocks > 1").groupBy("leader").agg(*count_exprs)
        )
        unresolved_buckets = materialize(
            unlinked_counts.filter("least(apart_from_typical, apart_from_random) > 0")
        )
        if unresolved_buckets.isEmpty():
            return block_links.select("id", "root")
        linked_to_pivot = F.expr(
            "if(apart_from_typical <= apart_from_random, typical, random)"
        )
        remaining = join_lookup(
            block_links, unresolved_buckets, ["leader"], "inner"
        ).withColumn("joined", linked_to_pivot)
        return block_links.select("id", "root").unionByName(
            self._across_blocks(remaining, candidate_texts)
        )

    def _within_blocks(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Cluster each block, returning each member's ``root`` and whether it matches each pivot's root."""
        sample_hash = F.xxhash64("leader", "id")
        pivots = F.min_by("id", F.struct("unique", "id")).alias("typical"), F.min_by(
            "id", sample_hash
        ).alias("random")
        layout = materialize(
            members.groupBy("leader").agg(
                self._blocks(F.lit(True)).alias("blocks"), *pivots
            )
        )
        block_id = _explode_block_ids("blocks", F.expr("id NOT IN (typical, random)"))
        assignments = materialize(
            join_lookup(members, layout, ["leader"], "inner").withColumn(
                "block", block_id
            )
        )
        assigned_texts = texts.join(broadcast_if_small(assignments), "id")
        blocks = assigned_texts.select(
            "leader", "block", "blocks", *_PIVOT_STRATEGIES, "id", "text"
        ).groupBy("leader", "block")
        output_schema = "leader long, blocks long, id long, root long, typical boolean, random boolean"
        return apply_to_groups(blocks, self._link_within, output_schema)

    def _link_within(self, block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        roots = cluster_block(self._sets(block), ids, self._rule)
        linked_to_pivot = {
            pivot: roots == roots[ids == block[pivot][0].as_py()][0]
            for pivot in _PIVOT_STRATEGIES
        }
        return pa.table(
            {
                "leader": block["leader"],
                "blocks": block["blocks"],
                "id": ids,
                "root": roots,
                **linked_to_pivot,
            }
        )

    def _across_blocks(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Find cross-block links for documents that are not connected to their bucket's pivot (``joined`` is false).

        Shingles unique to a document lower its similarity to every other. A linked pair must share r shingles per
        unique shingle in either document, where r = threshold / (1 - threshold). So each shares at least r times its
        unique count, and at least one, flagged ``close``, shares twice that. Pages that have only a template in
        common are not close and are never compared.
        """
        members = members.groupBy("leader", "id").agg(
            F.min("root").alias("root"), F.max("joined").alias("joined")
        )
        members = materialize(members)
        texts = materialize(_select_member_texts(members, texts))
        members = members.join(self._own_shingles(texts), "id")
        weighted_shared = (F.col("size") - F.col("own")) * (
            100 - self._rule.min_percent
        )
        weighted_unique = F.col("own") * self._rule.min_percent
        members = members.filter(weighted_shared >= weighted_unique).withColumn(
            "close", weighted_shared >= 2 * weighted_unique
        )
        # Compare unconnected documents with all others if they are close, otherwise only with close, connected ones.
        roles = """array(
            if(NOT joined, named_struct('of_close', close, 'probes', true), NULL),
            named_struct('of_close', true, 'probes', false),
            if(joined AND close, named_struct('of_close', false, 'probes', false), NULL))"""
        join_sides = materialize(
            members.selectExpr(
                "leader", "id", "root", "size", f"inline(array_compact({roles}))"
            )
        )

        grid_keys = ["leader", "of_close"]
        is_probe = F.col("probes")
        grids = join_sides.groupBy(*grid_keys).agg(
            self._blocks(is_probe).alias("rows"),
            self._blocks(~is_probe).alias("columns"),
        )
        assigned_texts = join_lookup(
            join_sides, materialize(grids.dropna()), grid_keys, "inner"
        ).join(texts, "id")
        assigned_texts = assigned_texts.withColumn(
            "row", _explode_block_ids("rows", is_probe)
        )
        assigned_texts = assigned_texts.withColumn(
            "column", _explode_block_ids("columns", ~is_probe)
        )
        return apply_to_groups(
            assigned_texts.groupBy(*grid_keys, "row", "column"),
            self._link_across,
            "id long, root long",
        )

    def _link_across(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probes", "descending")])
        old_roots = tile["root"].to_numpy()
        new_roots = cluster_block(
            self._sets(tile),
            old_roots,
            self._rule,
            probes=int(tile["probes"].to_numpy().sum()),
        )
        links = np.unique(
            np.stack([old_roots, new_roots])[:, old_roots != new_roots], axis=1
        )
        return pa.table({"id": links[0], "root": links[1]})

    def _own_shingles(self, texts: DataFrame) -> DataFrame:
        """Count each document's shingles (``size``) and those unique to it (``own``; 0 if its id has several texts)."""
        shingles_udf = batched_udf(
            texts.sparkSession,
            partial(_compute_shingles, rule=self._rule),
            "array<long>",
        )
        shingle_sets = texts.select("id", shingles_udf("text").alias("set"))
        postings = shingle_sets.select("id", F.explode("set").alias("shingle"))
        doc_frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("id").alias("id")
        )
        unique_counts = doc_frequencies.filter("holders = 1").groupBy("id").count()
        sizes = shingle_sets.groupBy("id").agg(
            F.sum(F.size("set")).alias("size"), F.count("*").alias("texts")
        )
        return sizes.join(unique_counts, "id", "left").selectExpr(
            "id", "size", "if(texts = 1, coalesce(count, 0), 0) AS own"
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for a group's documents matching ``condition``, or null if none match."""
        effective_size = F.greatest(
            "size", F.lit(self._block_shingles // _BLOCK_DOCUMENTS)
        )
        return F.ceil(F.sum(F.when(condition, effective_size)) / self._block_shingles)

    def _sets(self, rows: pa.Table) -> list[np.ndarray]:
        texts = rows["text"].combine_chunks()
        return [
            shingles
            for batch in iter_batch_slices(texts)
            for shingles in compute_shingle_sets(texts[batch], self._rule.shingle_words)
        ]


def _select_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(members.select("id")), "id", "left_semi")


def _explode_block_ids(count: str, single_block: Column) -> Column:
    hashed_block = F.array(F.pmod(F.xxhash64("id"), F.col(count)))
    return F.explode(
        F.when(single_block, hashed_block).otherwise(
            F.sequence(F.lit(0), F.col(count) - 1)
        )
    )
