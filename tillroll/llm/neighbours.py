"""Approximate nearest neighbour search using shifted space-filling curves.

See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves" (2001). Each distinct
vector (a *point*) is ranked on several Hilbert curves by a range-partitioned sort. A query is compared with the
points within a window around its rank on each curve, then the top candidates are merged and reranked exactly.

The window size is fitted so that it contains the exact neighbours of a bounded sample. It stays small for
structured data and approaches a full scan for random noise, where no index can do better.

Every curve shuffles all points, so vectors are quantized to one byte per component and curves are processed in
batches. This does not reduce recall: the codes bound the true distance, and the search falls back to the full
vectors wherever those bounds are too loose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import distances
from tillroll.llm.arrays import to_binary_array, to_matrix, lengths_to_offsets
from tillroll.llm.hilbert import curve_keys
from tillroll.operators.ranking import top_k_per_group
from tillroll.workspace import materialize

_RANK_RANGE_KEYS = ["n_dims", "curve", "stretch"]
_CANDIDATE_SCHEMA = "asker long, point long, least double, most double, n_dims int, curve int, stretch long"
_DISTANCE_SQL = "sqrt(aggregate(zip_with(asked, vector, (a, b) -> double(a) - double(b)), 0D, (sum, d) -> sum + d * d))"
_QUERY_BATCH_SIZE = 256
# Maximum candidates per requested neighbour. Above this, the rank range is searched again with exact vectors.
_CROWD = 8
# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    n_curves: int = 12,
    window: int | None = None,
    recall: float = 0.98,
    sample_size: int = 128,
    stretch: int = 4096,
    curves_per_batch: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row matching ``is_query``, excluding the row itself.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the Euclidean distance in double precision. Ties are broken by the lower id.

    ``window`` is the number of ranks searched on either side of a query. If omitted, it is fitted to reach
    ``recall`` on ``sample_size`` sampled vectors. Each task handles ``stretch`` ranks of one curve, and shuffle data
    for ``curves_per_batch`` curves is on disk at a time; these two settings only affect the execution plan.

    Rows are dropped if their id is null or their vector is null, empty, all zeros, or contains a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate rows count once, and an id with several vectors
    is scored by the nearest one. If there are fewer than ``k`` other rows, all are returned. Other columns are
    ignored, and empty input produces empty output.
    """
    valid_rows = _filter_valid_vectors(vectors, is_query)
    # Search for k + 1 neighbours throughout, since one of them may be the query itself.
    points = _deduplicate_vectors(valid_rows, k + 1)
    queries = (
        valid_rows.where("is_query")
        .join(points, "vector")
        .selectExpr("vec_id AS query_id", "point AS asker")
    )
    queries = materialize(queries.distinct())

    sample = (
        points.drop("ids")
        .orderBy(F.xxhash64("lowest", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    index = materialize(
        _quantize_points(points).join(
            _compute_curve_ranks(_compute_curve_keys(points, sample, n_curves, seed)),
            "point",
        )
    )
    if window is None:
        window = _fit_window_size(points, index, sample, k, recall)
    query_points = points.join(
        queries.selectExpr("asker AS point"), "point", "semi"
    ).select("point", "n_dims", "vector")
    query_points = materialize(
        query_points.join(index.select("point", "ranks"), "point").toDF(
            "asker", "n_dims", "asked", "ranks"
        )
    )

    searcher = _WindowSearch(k + 1, max(window, k), stretch)
    curve_batches = [
        range(n_curves)[start : start + curves_per_batch]
        for start in range(0, n_curves, curves_per_batch)
    ]
    matches = reduce(
        DataFrame.union,
        (
            searcher.search(index, points, query_points, curves)
            for curves in curve_batches
        ),
    )
    reranked = (
        materialize(_merge_candidates(matches, k + 1))
        .join(query_points, "asker")
        .join(points, "point")
    )
    reranked = reranked.selectExpr(
        "asker", "lowest", "ids", f"{_DISTANCE_SQL} AS score"
    )
    candidates = (
        top_k_per_group(reranked, ["asker"], ["score", "lowest"], k + 1, "rank")
        .join(queries, "asker")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    ranked = top_k_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        is_query.alias("is_query"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Assign a point id to each distinct vector. Keep its ``k`` lowest ``ids``, as no others can be in the result."""
    lowest_ids = top_k_per_group(
        rows.select("vector", "vec_id").distinct(), ["vector"], ["vec_id"], k, "rank"
    )
    points = lowest_ids.groupBy("vector").agg(
        F.min("vec_id").alias("lowest"), F.collect_list("vec_id").alias("ids")
    )
    return materialize(
        points.withColumns(
            {"n_dims": F.size("vector"), "point": F.monotonically_increasing_id()}
        )
    )


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch] | list[pa.Table],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension, yielding each group's rows and its vectors as a matrix."""
    for batch in batches:
        dimensions = np.asarray(batch["n_dims"])
        for n_dims in np.unique(dimensions):
            group = batch.filter(dimensions == n_dims)
            yield group, to_matrix(group["vector"])


def _compute_curve_keys(
    points: DataFrame, sample: pa.Table, n_curves: int, seed: int
) -> DataFrame:
    """Compute each point's ``key`` on each ``curve``, estimating the data's centre and spread from ``sample``."""
    sample_matrix = max(
        (matrix for _, matrix in _split_by_dimension([sample])),
        key=len,
        default=np.zeros((1, 1)),
    )
    centre = np.median(sample_matrix, axis=0)
    spread = (
        float(
            np.median(np.linalg.norm(sample_matrix - centre, axis=1))
            / np.sqrt(len(centre))
        )
        or 1.0
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, matrix in _split_by_dimension(batches):
            point_columns = {
                name: group[name] for name in ("point", "lowest", "n_dims")
            }
            for curve in range(n_curves):
                keys = to_binary_array(
                    curve_keys(matrix, centre, spread, curve, seed),
                    np.arange(len(group) + 1),
                )
                yield pa.record_batch(
                    {
                        **point_columns,
                        "curve": np.full(len(group), curve, np.int32),
                        "key": keys,
                    }
                )

    return points.drop("ids").mapInArrow(
        compute_keys, "point long, lowest long, n_dims int, curve int, key binary"
    )


def _compute_curve_ranks(keys: DataFrame) -> DataFrame:
    """Compute each point's ``ranks``, one per curve. Numbering continues across curves, as only differences matter."""
    sort_columns = ["n_dims", "curve", "key", "lowest"]
    sorted_keys = keys.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    numbered = materialize(
        sorted_keys.select("point", F.monotonically_increasing_id().alias("number"))
    )
    numbered = numbered.withColumn("range", F.shiftright("number", _ROW_BITS))
    # Collects only one row per range partition.
    sizes = numbered.groupBy("range").count().toArrow().sort_by("range")
    offsets = lengths_to_offsets(np.asarray(sizes["count"]))[:-1] - (
        np.asarray(sizes["range"]) << _ROW_BITS
    )
    offsets_df = F.broadcast(
        keys.sparkSession.createDataFrame(
            pa.table({"range": sizes["range"], "shift": offsets})
        )
    )
    ranks_by_curve = F.sort_array(F.collect_list(F.expr("number + shift")))
    return (
        numbered.join(offsets_df, "range")
        .groupBy("point")
        .agg(ranks_by_curve.alias("ranks"))
    )


def _quantize_points(points: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, matrix in _split_by_dimension(batches):
            yield group.select(["point", "n_dims"]).append_column(
                "code", distances.encode(matrix)
            )

    return points.select("point", "n_dims", "vector").mapInArrow(
        encode, "point long, n_dims int, code binary"
    )


def _fit_window_size(
    points: DataFrame, index: DataFrame, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the window size covering a ``recall`` fraction of the sample's exact neighbours on at least one curve."""
    sample_by_dim = {
        matrix.shape[1]: (np.asarray(group["point"]), matrix)
        for group, matrix in _split_by_dimension([sample])
    }

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group, matrix in _split_by_dimension(batches):
            if matrix.shape[1] in sample_by_dim:
                sample_ids, sample_matrix = sample_by_dim[matrix.shape[1]]
                point_ids = np.asarray(group["point"])
                lowest_ids = np.asarray(group["lowest"])
                row, column, score, _ = distances.find_nearest_pairs(
                    sample_matrix,
                    matrix,
                    lowest_ids,
                    sample_ids[:, None] != point_ids,
                    k,
                )
                yield pa.record_batch(
                    [sample_ids[row], point_ids[column], lowest_ids[column], score],
                    column_names,
                )

    column_names = ["asker", "point", "lowest", "score"]
    scored = points.drop("ids").mapInArrow(
        find_exact_neighbours, "asker long, point long, lowest long, score double"
    )
    # Both broadcasts have at most k rows per sampled point.
    exact_pairs = F.broadcast(
        top_k_per_group(scored, ["asker"], ["score", "lowest"], k, "rank").select(
            "asker", "point"
        )
    )
    query_ranks = F.broadcast(
        index.selectExpr("point AS asker", "ranks AS asker_ranks").join(
            exact_pairs, "asker"
        )
    )
    gap_sql = "array_min(zip_with(ranks, asker_ranks, (a, b) -> abs(a - b))) AS gap"
    gaps = np.asarray(
        index.join(query_ranks, "point").selectExpr(gap_sql).toArrow()["gap"]
    )
    return int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidates across windows, pruning those whose distance bounds rule out the top ``k``."""
    bounds = candidates.groupBy("asker", "point").agg(
        F.max("least").alias("least"), F.min("most").alias("most")
    )
    cutoffs = (
        top_k_per_group(bounds, ["asker"], ["most"], k, "rank")
        .groupBy("asker")
        .agg(F.max("most").alias("reach"))
    )
    return (
        bounds.join(cutoffs, "asker").where("least <= reach").select("asker", "point")
    )


@dataclass(frozen=True)
class _WindowSearch:
    """Searches for the ``k`` nearest points within ``width`` ranks, with ``stretch`` ranks per task."""

    k: int
    width: int
    stretch: int

    def search(
        self,
        index: DataFrame,
        points: DataFrame,
        query_points: DataFrame,
        curves: Sequence[int],
    ) -> DataFrame:
        """Return candidates with distance bounds: a superset of the nearest points in each query's window per curve."""
        ranges_sql = f"sequence(greatest(at - {self.width}, 0) DIV {self.stretch}, (at + {self.width}) DIV {self.stretch})"
        point_rows = _explode_curve_ranks(index, curves).withColumn(
            "stretch", F.expr(f"at DIV {self.stretch}")
        )
        query_rows = _explode_curve_ranks(query_points, curves).withColumn(
            "stretch", F.explode(F.expr(ranges_sql))
        )
        candidates = self._in_stretches(point_rows, query_rows, self._by_codes)
        unresolved = candidates.where("point IS NULL")
        if unresolved.isEmpty():
            return candidates
        point_rows = point_rows.drop("code").join(
            materialize(unresolved.select(*_RANK_RANGE_KEYS).distinct()),
            _RANK_RANGE_KEYS,
            "semi",
        )
        point_rows = point_rows.join(
            points.select("point", "lowest", "vector"), "point"
        )
        exact_pairs = self._in_stretches(
            point_rows,
            query_rows.join(unresolved, ["asker", *_RANK_RANGE_KEYS], "semi"),
            self._by_vectors,
        )
        return candidates.where("point IS NOT NULL").union(exact_pairs)

    def _in_stretches(
        self,
        point_rows: DataFrame,
        query_rows: DataFrame,
        compare: Callable[..., pa.Table],
    ) -> DataFrame:
        def search_range(key, points, queries):
            if not len(points) or not len(queries):
                return pa.table({})
            candidates = []
            for query_batch in filter(len, queries.to_batches(_QUERY_BATCH_SIZE)):
                in_window = (
                    np.abs(
                        np.asarray(query_batch["at"])[:, None]
                        - np.asarray(points["at"])
                    )
                    <= self.width
                )
                candidates.append(compare(points, query_batch, in_window))
            candidates = pa.concat_tables(candidates)
            for name, value in zip(_RANK_RANGE_KEYS, key, strict=True):
                candidates = candidates.append_column(
                    name, pa.repeat(value, len(candidates))
                )
            return candidates

        cogrouped = point_rows.groupBy(*_RANK_RANGE_KEYS).cogroup(
            query_rows.groupBy(*_RANK_RANGE_KEYS)
        )
        return materialize(cogrouped.applyInArrow(search_range, _CANDIDATE_SCHEMA))

    def _by_codes(
        self, points: pa.Table, queries: pa.RecordBatch, in_window: np.ndarray
    ) -> pa.Table:
        """Find candidates using quantized codes. A query with too many gets a single row with a null point instead."""
        query_matrix = to_matrix(queries["asked"])
        pairs = distances.find_candidate_pairs(
            query_matrix,
            *distances.dequantize(points["code"], query_matrix.shape[1]),
            in_window,
            self.k,
        )
        needs_exact = np.bincount(pairs.row)[pairs.row] > _CROWD * self.k
        keep_mask = ~needs_exact | (np.diff(pairs.row, prepend=-1) > 0)
        return _build_pair_table(
            points, queries, pairs.take(keep_mask), needs_exact[keep_mask]
        )

    def _by_vectors(
        self, points: pa.Table, queries: pa.RecordBatch, in_window: np.ndarray
    ) -> pa.Table:
        query_matrix = to_matrix(queries["asked"])
        matrix = to_matrix(points["vector"])
        lowest_ids = np.asarray(points["lowest"])
        return _build_pair_table(
            points,
            queries,
            distances.find_nearest_pairs(
                query_matrix, matrix, lowest_ids, in_window, self.k
            ),
        )


def _explode_curve_ranks(ranked: DataFrame, curves: Sequence[int]) -> DataFrame:
    """Explode to one row per ``curve``, with the rank on that curve in ``at``."""
    by_curve = ranked.withColumn("curve", F.explode(F.lit(list(curves))))
    return by_curve.withColumn("at", F.expr("ranks[curve]")).drop("ranks")


def _build_pair_table(
    points: pa.Table,
    queries: pa.RecordBatch,
    pairs: distances.CandidatePairs,
    needs_exact: np.ndarray | None = None,
) -> pa.Table:
    query_ids = queries["asker"].take(pairs.row)
    point_ids = points["point"].take(pa.array(pairs.column, mask=needs_exact))
    return pa.table(
        {
            "asker": query_ids,
            "point": point_ids,
            "least": pairs.least,
            "most": pairs.most,
        }
    )
