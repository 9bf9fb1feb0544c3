"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import pack_rows_with_key, row_key
from tillroll.operators.ranking import with_rank, with_running_totals
from tillroll.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so copy counts do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(28, 15)"


def fixed_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(default_weight))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [], [F.asc_nulls_last("source")], "position")
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("position")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. ``budget`` times the corpus size is allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to the others.

    Each document's expected copy count is ``target / source_size``. These are summed cumulatively per source, with
    one random offset added, and a document is sampled once for each integer the sum crosses. Its copy count is thus
    its expected count rounded down or up. Documents are sorted by size, so a source's sampled word count (``taken``)
    differs from its target by at most the size of its largest document.

    Null text has size 0, and sources with no words or no weight are not sampled. A null source forms its own group.
    Duplicate rows and rows with null ids each get an output row. Other columns are ignored, and empty input gives
    an empty result.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        docs.select(row_key("source").alias("key"), "source", word_count.alias("size"))
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_source_targets(
        weight_fn(sources), budget, max_epochs
    ).withColumnRenamed("source", "of_source")

    expected_copies = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_epochs)
    ).cast(_COPIES_TYPE)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    with_targets = doc_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("of_source"))
    )
    with_tiebreaker = with_targets.withColumn("lot", F.xxhash64("key", F.lit(seed)))
    running_totals = with_running_totals(
        with_tiebreaker, ["source"], ["size", "lot", "key"], expected=expected_copies
    )
    cumulative = F.col("expected_so_far").cast("decimal(34, 15)") + offset
    return running_totals.withColumn(
        "copies",
        (F.floor(cumulative) - F.floor(cumulative - expected_copies)).cast("int"),
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.expr("copies * size AS taken"),
        "copies",
        "source",
        "key",
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, numbering its copies from 1 in ``epoch``.

    An existing ``epoch`` column is replaced. Copy counts are summed over rows with the same id, source and text.
    """
    plan = plan_mix(docs, weight_fn, budget, max_epochs, seed)
    copy_counts = (
        plan.where("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    keyed_rows = pack_rows_with_key(
        docs.drop("epoch"), row_key("source")
    ).dropDuplicates(["key"])
    return keyed_rows.join(copy_counts, "key").select(
        "row.*", F.expr("explode(sequence(1L, copies)) AS epoch")
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: each source gets its weight times a common level, up to its cap.

    Sources are sorted by the level at which they reach their caps. Each gives a candidate level, assuming that all
    preceding sources are capped, and the highest candidate is the solution.
    """
    sources = sources.selectExpr(
        "source", "source_size", "weight", f"{float(max_epochs)}D * source_size AS cap"
    )
    total_target = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.where("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    running_totals = with_running_totals(
        active_sources,
        [],
        ["full_at", "source"],
        caps=F.col("cap"),
        weights=F.col("weight"),
    )
    candidate_levels = (total_target - F.expr("caps_so_far - cap")) / F.expr(
        "weights_in_group - weights_so_far + weight"
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least("cap", F.greatest("weight", F.lit(0.0)) * level)
    return materialize(sources.select("source", "source_size", target.alias("target")))
