"""Group near-duplicate documents with an exact Jaccard self-join on word shingles, using PartEnum signatures.

Similar sets share a signature, but a signature's candidate pairs are never enumerated. Only group membership
matters, so a signature is resolved once all its sets are known to be in one group. Sets with unresolved signatures
are bucketed into *cells*, which are split into *tiles* small enough for one task:

1. Fast passes assign each set to one tile and compare within tiles. Two passes can merge a group of any size.
2. Once they are no longer cost-effective, a final pass compares each cell's tiles pairwise, skipping same-group pairs.

A large group of near-duplicates therefore takes linear work. The cost is quadratic only among sets that share most
of their shingles but are not linked, which any exact method has to compare directly.

Aggregates are materialized before being joined back to their rows, since only then can Spark split a skewed join key.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import blocks
from tillroll.llm.arrays import to_list_array, flatten_lists
from tillroll.llm.partenum import (
    PackedSets,
    Signatures,
    count_similar,
    merge_similar,
    shingle_sets,
)
from tillroll.llm.rows import TEXT_HASH_SEED, pack_rows_with_key, row_key
from tillroll.operators.components import connected_components
from tillroll.workspace import materialize

_SIGNATURE_SCHEMA = (
    "node long, doc_id long, text_hash long, n_shingles long, fingerprint binary, "
    "shingles array<long>, signatures array<long>"
)
# Fixed cost per set, added to its shingle count to bound the number of small sets in a tile.
_SET_OVERHEAD = 250
# Up to this many tiles, comparing a cell's tiles pairwise is cheaper than another fast pass.
_SMALL_TILE_COUNT = 4


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_shingles: int = 500_000,
    block_bytes: int = blocks.BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. Two documents are linked when the Jaccard
    similarity of their shingle sets is at least ``threshold``; shingles are compared by 64-bit hashes. There are no
    false negatives. ``tile_shingles`` and ``block_bytes`` affect only the execution plan.

    ``count_links`` adds ``n_links``, the number of other rows that a row links to. Identical sets are counted in one
    step and no pairs are stored, but the cost is quadratic in the number of distinct sets in a group.

    Text shorter than ``shingle_words`` words forms one shingle. Null or blank text has no shingles and no links.
    Duplicate rows each get an output row and are linked by text only. Null ids are ignored when choosing the
    minimum id. Other columns are ignored, and empty input gives an empty result.
    """
    members = materialize(
        _assign_duplicate_groups(
            docs, threshold, shingle_words, tile_shingles, block_bytes, count_links
        )
    )
    component_ids = materialize(
        members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    count_columns = ["n_links"] if count_links else []
    return members.join(component_ids, "label").select(
        "doc_id", "n_shingles", "component_id", *count_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_shingles: int = 500_000,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the lowest id in each ``near_duplicate_groups`` group, preserving all its columns.

    Null ids sort last, ties are broken by text hash, and identical rows are deduplicated.
    """
    members = _assign_duplicate_groups(
        docs, threshold, shingle_words, tile_shingles, block_bytes
    )
    first_member = F.min(
        F.struct(F.col("doc_id").isNull(), F.struct("doc_id", "text_hash").alias("key"))
    )
    canonical_keys = members.groupBy("label").agg(first_member["key"].alias("key"))
    return (
        pack_rows_with_key(docs, row_key())
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_shingles: int,
    block_bytes: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's id, text hash, shingle count and group ``label``, plus ``n_links`` if requested."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    doc_signatures = materialize(
        _compute_signatures(
            blocks.partition_into_blocks(docs, block_bytes),
            threshold_ratio,
            shingle_words,
        )
    )
    candidates = doc_signatures.where("fingerprint IS NOT NULL")
    representatives = materialize(
        candidates.groupBy("fingerprint").agg(F.min("node").alias("original"))
    )
    distinct_sets = candidates.join(
        representatives.selectExpr("original AS node"), "node", "semi"
    )
    labels = _label_groups(
        distinct_sets, threshold_ratio, tile_shingles
    ).withColumnRenamed("node", "original")
    columns = ["doc_id", "text_hash", "n_shingles", "label"]
    if count_links:
        copy_counts = candidates.groupBy("fingerprint").agg(
            F.min("node").alias("original"), F.count("*").alias("n_copies")
        )
        link_counts = _count_links(
            distinct_sets,
            materialize(copy_counts.join(labels, "original")),
            threshold_ratio,
            tile_shingles,
        )
        labels = materialize(labels.join(link_counts, "original"))
        columns = [*columns, "n_links"]
    singletons = doc_signatures.where("fingerprint IS NULL").selectExpr(
        "*", "node AS label", "0L AS n_links"
    )
    return (
        doc_signatures.join(representatives, "fingerprint")
        .join(labels, "original")
        .select(columns)
        .union(singletons.select(columns))
    )


def _compute_signatures(
    doc_blocks: blocks.DocumentBlocks, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Assign each row a node id, and add the shingle set, fingerprint and signatures for duplicate candidates."""

    def get_nonempty_signatures(docs: pa.Table) -> np.ndarray:
        signatures = Signatures(shingle_sets(docs, shingle_words), threshold)
        return signatures.hashes[signatures.filled]

    def compute_block_signatures(
        docs: pa.Table, signature_counts: pa.Table
    ) -> pa.Table:
        sets = shingle_sets(docs, shingle_words)
        signatures = Signatures(sets, threshold)
        selected_signatures = signatures.kept(
            blocks.frequency_levels(
                signatures.hashes[signatures.filled], signature_counts
            )
        )
        is_candidate = selected_signatures.sizes > 0
        candidate_sets = sets.where(np.repeat(is_candidate, sets.sizes))
        fingerprints = [
            xxhash.xxh3_128_digest(sets.of(i)) if candidate else None
            for i, candidate in enumerate(is_candidate)
        ]
        text_hashes = [
            xxhash.xxh64_intdigest(text or b"", TEXT_HASH_SEED)
            for text in docs["text"].to_pylist()
        ]
        return pa.table(
            {
                "node": (docs["block"][0].as_py() << 32) + np.arange(len(docs)),
                "doc_id": docs["doc_id"],
                "text_hash": np.array(text_hashes, np.uint64).view(np.int64),
                "n_shingles": sets.sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": to_list_array(
                    candidate_sets.values.view(np.int64), candidate_sets.offsets
                ),
                "signatures": to_list_array(
                    selected_signatures.values.view(np.int64),
                    selected_signatures.offsets,
                ),
            }
        )

    return doc_blocks.each_with(
        blocks.count_keys(doc_blocks, get_nonempty_signatures),
        compute_block_signatures,
        _SIGNATURE_SCHEMA,
    )


def _label_groups(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Assign each distinct set a ``label``, the minimum ``node`` in its group."""
    pending = sets.select(
        "node",
        F.col("node").alias("label"),
        _tile_fraction(tile_shingles),
        "shingles",
        "signatures",
    )
    labels = pending.select("node", "label")
    previous_cost = float("inf")
    for iteration in count():
        cells = materialize(_find_unresolved_cells(pending))
        n_tiles, cost = _estimate_final_pass_size(cells)
        if not cost:
            return labels
        is_final_pass = iteration > 0 and (
            cost <= _SMALL_TILE_COUNT * n_tiles
            or (iteration > 1 and cost > previous_cost / 2)
        )
        tasks = (
            _assign_tile_pairs(cells)
            if is_final_pass
            else _assign_random_tiles(cells, iteration)
        )
        label_mapping = connected_components(
            _find_spanning_links(pending.join(tasks, "node"), threshold)
        ).toDF("label", "merged")
        labels = materialize(
            labels.join(label_mapping, "label", "left").selectExpr(
                "node", "nvl(merged, label) AS label"
            )
        )
        if is_final_pass:
            return labels
        pending = pending.drop("label").join(labels, "node")
        previous_cost = cost


def _tile_fraction(tile_shingles: int) -> Column:
    """Return the fraction of a tile's capacity that a set occupies."""
    return (
        F.least(F.col("n_shingles") + _SET_OVERHEAD, F.lit(tile_shingles))
        / tile_shingles
    ).alias("weight")


def _find_unresolved_cells(sets: DataFrame) -> DataFrame:
    """Assign the sets of each signature that spans multiple groups to a ``cell``, keyed by their minimum label."""
    postings = sets.select(
        "node", "label", "weight", F.explode("signatures").alias("signature")
    )
    label_ranges = postings.groupBy("signature").agg(
        F.min("label").alias("cell"), F.max("label").alias("highest")
    )
    unresolved_postings = postings.join(
        materialize(label_ranges.where("cell < highest")), "signature"
    )
    return unresolved_postings.select("cell", "node", "label", "weight").distinct()


def _estimate_final_pass_size(cells: DataFrame) -> tuple[float, float]:
    """Return the size of the unresolved sets and the estimated shuffle size of a final pass, both in tiles."""
    groups = cells.groupBy("cell", "label").agg(F.sum("weight").alias("weight"))
    shuffle_sizes = groups.groupBy("cell").agg(
        F.expr("sum(weight) + pow(sum(weight), 2) - sum(weight * weight) AS sent")
    )
    set_sizes = cells.groupBy("node").agg(F.max("weight").alias("held"))
    return tuple(
        set_sizes.unionByName(shuffle_sizes, allowMissingColumns=True)
        .agg(F.sum("held"), F.sum("sent"))
        .first()
    )


def _assign_random_tiles(cells: DataFrame, seed: int) -> DataFrame:
    """Assign each set to one random tile in its lowest-numbered cell."""
    assignments = cells.groupBy("node").agg(
        F.min("cell").alias("cell"), F.max("weight").alias("weight")
    )
    tile_counts = materialize(
        assignments.groupBy("cell").agg(F.ceil(F.sum("weight")).alias("n_tiles"))
    )
    tile = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("n_tiles"))
    return assignments.join(tile_counts, "cell").select(
        "node", F.xxhash64("cell", tile).alias("task")
    )


def _assign_tile_pairs(cells: DataFrame) -> DataFrame:
    """Assign sets to tasks so that any two sets in the same cell but different groups share a task.

    A group larger than one tile gets dedicated tiles, which need not be compared with each other. Smaller groups
    share the tiles with ``side`` -1.
    """
    groups = cells.groupBy("cell", "label").agg(F.sum("weight").alias("total"))
    groups = materialize(groups.withColumn("side", F.expr("if(total > 1, label, -1)")))
    tile_counts = materialize(
        groups.groupBy("cell", "side").agg(F.ceil(F.sum("total")).alias("n_tiles"))
    )
    assignments = cells.join(groups, ["cell", "label"]).join(
        tile_counts, ["cell", "side"]
    )
    assignments = assignments.selectExpr(
        "cell", "node", "struct(side, pmod(xxhash64(node), n_tiles) AS tile) AS own"
    )
    tiles = tile_counts.selectExpr(
        "cell", "side", "explode(sequence(0L, n_tiles - 1)) AS tile"
    )
    pairs = assignments.join(
        tiles.selectExpr("cell", "struct(side, tile) AS other"), "cell"
    )
    pairs = pairs.where("own.side = -1 OR own.side != other.side")
    return pairs.selectExpr(
        "node", "xxhash64(cell, least(own, other), greatest(own, other)) AS task"
    )


def _find_spanning_links(assigned_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the sets within each task and return only the links between labels needed to connect similar sets."""

    def find_task_links(sets):
        labels = np.asarray(sets["label"])
        merged = merge_similar(*_shingles_and_signatures(sets), labels, threshold)
        return pa.table(
            {"node": labels[merged != labels], "neighbour": merged[merged != labels]}
        )

    by_task = assigned_sets.select("task", "label", "shingles", "signatures").groupBy(
        "task"
    )
    return by_task.applyInArrow(find_task_links, "node long, neighbour long")


def _count_links(
    sets: DataFrame, representatives: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Count links per ``original``, which represents ``n_copies`` rows. Each tile pair in a group is compared once."""

    def count_tile_pair_links(tile_pair):
        sides = np.asarray(tile_pair["side"])
        n_copies = np.asarray(tile_pair["n_copies"])
        n_links = count_similar(
            *_shingles_and_signatures(tile_pair), sides, n_copies, threshold
        )
        return tile_pair.select(["original"]).append_column(
            "n_links", pa.array(n_links)
        )

    members = sets.select(
        F.col("node").alias("original"),
        _tile_fraction(tile_shingles),
        "shingles",
        "signatures",
    )
    members = members.join(representatives, "original")
    groups = members.groupBy("label").agg(
        F.ceil(F.sum("weight")).alias("n_tiles"), F.count("*").alias("n_sets")
    )
    assignments = members.join(
        materialize(groups.where("n_sets > 1")), "label"
    ).selectExpr(
        "*",
        "pmod(xxhash64(original), n_tiles) AS own",
        "explode(sequence(0L, n_tiles - 1)) AS other",
    )
    tasks = assignments.selectExpr(
        *("label", "least(own, other) AS low", "greatest(own, other) AS high"),
        *(
            "original",
            "if(own = other, original, own) AS side",
            "n_copies",
            "shingles",
            "signatures",
        ),
    )
    cross_set_counts = tasks.groupBy("label", "low", "high").applyInArrow(
        count_tile_pair_links, "original long, n_links long"
    )
    link_counts = cross_set_counts.union(
        representatives.selectExpr("original", "n_copies - 1")
    )
    return link_counts.groupBy("original").agg(F.sum("n_links").alias("n_links"))


def _shingles_and_signatures(sets: pa.Table) -> tuple[PackedSets, PackedSets]:
    return PackedSets(*flatten_lists(sets["shingles"])), PackedSets(
        *flatten_lists(sets["signatures"])
    )
