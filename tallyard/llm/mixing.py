"""Mix sources to target weights using entropy balancing.

Among all sampling rates that meet the targets, those that minimise word-weighted KL divergence from
the corpus are exponential in one Lagrange multiplier per constraint. The multipliers minimise a
convex dual. See Hainmueller, "Entropy balancing for causal effects" (2012).
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, cycle
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    key_columns,
    numbers,
    run_steps,
    join_findings,
)
from tallyard.operators.skew import shuffle_partitions
from tallyard.sources.readers import literal_table
from tallyard.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Each distinct value adds a constraint whose multiplier is held in memory and broadcast.
MAX_SOURCES = 100_000
MAX_PRESERVED_VALUES = 256

# A preserved total may deviate by this fraction per unit of its multiplier, ensuring feasibility.
_CONSTRAINT_SLACK = 0.05
_MAX_PASSES = 200
# Keep rounding while a source is short by over this fraction of its target and documents still fit.
_CONVERGENCE_TOLERANCE = 0.005


class Moments(NamedTuple):
    """Aggregates from one pass over the documents, used to evaluate the dual at given multipliers.

    ``curvature`` has one row per constraint. Its first column holds the Hessian's diagonal for the
    sources, which never share a document. The remaining columns correspond to the preserved values.
    """

    integral: float
    taken: np.ndarray
    curvature: np.ndarray


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    preserve: Sequence[str] = (),
    budget: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute the sampling ``rate`` and number of ``copies`` for each document.

    Also adds ``size``, ``source_size``, ``target`` and ``taken``, all measured in words.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``: either
    a mapping from ``source`` to weight (default 0), or a list cycled over the sources in code point
    order, nulls last. Each target is capped at ``max_copies`` times the source size, and the excess
    is redistributed. The marginal distributions of the ``preserve`` columns are maintained as far
    as the targets allow.

    Rates are rounded up or down using a document hash, so results are deterministic, and each
    source misses its target by at most half its longest document. Null is treated as a regular
    source or value, and documents with no words get zero copies. Duplicate rows are all counted,
    and are rounded together as if they were one long document.
    """
    margins = [col(name).cast("string") for name in ("source", *preserve)]
    join_key = [
        key_columns()[0],
        xxhash64("text", to_json(array(*margins))).alias("version"),
    ]

    def build_plan() -> DataFrame:
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        doc_sizes = documents.select(
            *join_key, array(*margins).alias("values"), word_count.alias("size")
        )
        units = doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("words"))
        unit_rates = _with_rates(
            materialize(units), len(margins), weights, budget, max_copies
        )
        return _with_copies(unit_rates).select(*DOC_KEY, *plan_columns)

    plan_columns = ["size", "source_size", "target", "rate", "copies"]
    plan = join_findings(
        documents,
        run_steps(documents.sparkSession, build_plan),
        lambda findings: {name: findings[name] for name in plan_columns},
        join_key,
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mixed corpus by exploding ``plan_mix`` rows, with ``copy`` from 1 to ``copies``."""
    plan = plan_mix(documents, weights, **options)
    return plan.withColumn("copy", explode(numbers(1, col("copies"))))


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``limits`` proportionally."""
    allocations = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        allocations[uncapped] = (
            (total - allocations[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_limit = allocations > limits
        if not over_limit.any():
            break
        allocations[over_limit], uncapped[over_limit] = limits[over_limit], False
    return allocations


def solve_dual(
    compute_moments: Callable[[np.ndarray], Moments],
    start: np.ndarray,
    targets: np.ndarray,
    num_sources: int,
) -> np.ndarray:
    """Find the multipliers that minimise the dual using Newton's method with step halving."""
    ridge = np.where(
        np.arange(len(targets)) < num_sources,
        0,
        _CONSTRAINT_SLACK * np.maximum(targets, 1),
    )
    accepted = start
    step = np.zeros(len(start))
    best_objective = math.inf
    for _ in range(_MAX_PASSES):
        trial = accepted + step
        moments = compute_moments(trial)
        objective = moments.integral - trial @ targets + ridge @ trial**2 / 2
        if objective > best_objective + 1e-12 * targets.sum():
            step /= 2
            continue
        accepted, best_objective = trial, objective
        gradient = moments.taken - targets + ridge * trial
        if np.all(np.abs(gradient) <= 1e-3 + 1e-9 * targets):
            return accepted
        step = _newton_step(gradient, moments.curvature, ridge, num_sources)
    raise ArithmeticError(f"entropy balancing did not converge in {_MAX_PASSES} passes")


def _newton_step(
    gradient: np.ndarray, curvature: np.ndarray, ridge: np.ndarray, num_sources: int
) -> np.ndarray:
    """Solve the Newton system using the Schur complement of the diagonal source block."""
    source_gradient = gradient[:num_sources]
    value_gradient = gradient[num_sources:]
    # A source whose documents are all at the cap has no curvature to limit its step.
    diagonal = np.maximum(curvature[:num_sources, 0], np.abs(source_gradient) + 1e-6)
    coupling = curvature[:num_sources, 1:]
    scaled_coupling = coupling.T / diagonal
    schur_complement = (
        curvature[num_sources:, 1:]
        + np.diag(ridge[num_sources:])
        - scaled_coupling @ coupling
    )
    value_step = np.linalg.solve(
        schur_complement, scaled_coupling @ source_gradient - value_gradient
    )
    return np.append(-(source_gradient + coupling @ value_step) / diagonal, value_step)


def _with_rates(
    units: DataFrame, num_margins: int, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    margin_totals = [
        _count_words_by_value(units, margin) for margin in range(num_margins)
    ]
    sources = list(margin_totals[0])
    sizes = np.array(list(margin_totals[0].values()), float)
    weight_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    source_weights = np.array(
        [weight_by_source.get(source, 0) for source in sources], float
    )
    targets = allocate_by_weight(
        budget * sizes.sum(), source_weights, max_copies * sizes
    )
    preserved_targets = np.array(
        [count for totals in margin_totals[1:] for count in totals.values()], float
    )
    preserved_targets *= targets.sum() / max(sizes.sum(), 1)

    units = _with_constraints(units, margin_totals)
    source = col("constraints")[0]
    units = units.withColumns(
        {
            "source": source,
            "source_size": _array_literal(list(margin_totals[0].values()), "bigint")[
                source
            ],
            "target": _array_literal(targets.tolist())[source],
        }
    )
    # Documents with the same constraints share a rate, so pre-aggregate them for the solver.
    strata = units.groupBy("constraints", "source_size", "target")
    strata = materialize(strata.agg(F.sum("words").alias("words")))
    initial_log_rates = np.log(np.where(targets > 0, targets / np.maximum(sizes, 1), 1))
    multipliers = solve_dual(
        lambda trial: _compute_moments(strata, trial, len(sources), max_copies),
        np.append(initial_log_rates, np.zeros(len(preserved_targets))),
        np.append(targets, preserved_targets),
        len(sources),
    )
    # Round so that floating-point summation order cannot change the number of copies.
    rate = F.round(_sampling_rate(_log_rate(multipliers), max_copies), 9)
    return units.withColumn("rate", rate).drop("constraints")


def _count_words_by_value(units: DataFrame, margin: int) -> dict[str | None, int]:
    """Count words per value of one constrained column, in code point order with nulls last."""
    max_values = MAX_PRESERVED_VALUES if margin else MAX_SOURCES
    rows = (
        units.groupBy(col("values")[margin])
        .agg(F.sum("words"))
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(
            f"a column to balance has over {max_values} values; group them first"
        )
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


def _with_constraints(units: DataFrame, margin_totals: list[dict]) -> DataFrame:
    """Replace ``values`` with ``constraints``, an array of the matching constraint indices."""
    units = units.withColumn("constraints", array().cast("array<int>"))
    offsets = accumulate(map(len, margin_totals), initial=0)
    for margin, (totals, offset) in enumerate(zip(margin_totals, offsets)):
        rows = list(enumerate(totals, offset))
        lookup = broadcast(
            literal_table(units.sparkSession, "number int, value string", rows)
        )
        units = (
            units.join(lookup, col("values")[margin].eqNullSafe(col("value")))
            .withColumn("constraints", array_append("constraints", col("number")))
            .drop("number", "value")
        )
    return units.drop("values")


def _array_literal(values: list, element_type: str = "double") -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _log_rate(multipliers: np.ndarray) -> Column:
    multiplier_array = _array_literal(multipliers.tolist())
    return aggregate(
        "constraints", lit(0.0), lambda acc, index: acc + multiplier_array[index]
    )


def _is_rate_fixed(max_copies: int) -> Column:
    """Check whether a source's target forces its sampling rate to zero or ``max_copies``."""
    return (col("target") <= 0) | (col("target") >= max_copies * col("source_size"))


def _sampling_rate(log_rate: Column, max_copies: int) -> Column:
    fixed_rate = when(col("target") > 0, float(max_copies)).otherwise(0.0)
    return when(_is_rate_fixed(max_copies), fixed_rate).otherwise(
        least(exp(log_rate), lit(float(max_copies)))
    )


def _compute_moments(
    strata: DataFrame, multipliers: np.ndarray, num_sources: int, max_copies: int
) -> Moments:
    """Aggregate the terms of the dual objective, gradient and Hessian in one Spark job."""
    log_rate = col("tilt")
    constraints = col("constraints")
    expected_words = col("words") * _sampling_rate(log_rate, max_copies)
    is_clamped = _is_rate_fixed(max_copies) | (log_rate > math.log(max_copies))
    # The rate is constant above the cap, so its integral grows linearly.
    integral = expected_words * when(
        is_clamped, 1 + log_rate - math.log(max_copies)
    ).otherwise(1)
    column_indices = transform(
        constraints, lambda index: greatest(index - num_sources + 1, lit(0))
    )
    sums = (
        strata.withColumn("tilt", _log_rate(multipliers))
        .withColumn("row", explode(constraints))
        .withColumn("column", explode(column_indices))
        .groupBy("row", "column")
        .agg(
            F.sum(integral),
            F.sum(expected_words),
            F.sum(when(is_clamped, 0.0).otherwise(expected_words)),
        )
        .toDF("row", "column", "integral", "taken", "curvature")
        .toArrow()
    )
    row, column, *measures = (values.to_numpy() for values in sums.columns)
    dense_sums = np.zeros((3, len(multipliers), len(multipliers) - num_sources + 1))
    dense_sums[:, row, column] = measures
    return Moments(
        dense_sums[0, :num_sources, 0].sum(), dense_sums[1, :, 0], dense_sums[2]
    )


def _with_copies(unit_rates: DataFrame) -> DataFrame:
    """Floor all rates to get ``copies``, then round some up until each source meets its target.

    Documents are ranked by Pareto sampling (Rosén, 1997), so the probability of rounding up
    approximates the fractional part of the rate. Documents that fit within the target are selected
    first, and short documents fill the remaining shortfall.
    """
    fraction = col("rate") - floor("rate")
    uniform_draw = (shiftrightunsigned(xxhash64(*DOC_KEY), 12) + 0.5) / 2.0**52
    word_count = col("words")
    odds_ratio = uniform_draw * (1 - fraction) / ((1 - uniform_draw) * fraction)
    units = unit_rates.withColumns(
        {
            "copies": when(word_count > 0, floor("rate")).otherwise(0).cast("int"),
            "turn": when((fraction > 0) & (word_count > 0), log(odds_ratio)),
        }
    )
    units = materialize(units)
    exceeds_tolerance = col("missing") > _CONVERGENCE_TOLERANCE * col("target")
    while (
        not _with_shortfall(units)
        .filter(_can_round_up(0) & exceeds_tolerance)
        .isEmpty()
    ):
        units = materialize(_round_up_copies(units, overshoot=0))
    return _round_up_copies(units, overshoot=0.5)


def _with_shortfall(units: DataFrame) -> DataFrame:
    shortfall = F.max("target") - F.sum(col("copies") * col("words"))
    return units.join(
        broadcast(units.groupBy("source").agg(shortfall.alias("missing"))), "source"
    )


def _can_round_up(overshoot: float) -> Column:
    return col("turn").isNotNull() & (col("words") * (1 - overshoot) <= col("missing"))


def _round_up_copies(units: DataFrame, overshoot: float) -> DataFrame:
    """Round up eligible documents in rank order within each source.

    Stop when a document would exceed the target by more than ``overshoot`` times its word count.
    """
    with_shortfall = _with_shortfall(units)
    should_round_up = col("reached") - col("words") * overshoot <= col("missing")
    updated = _with_cumulative_words(
        with_shortfall.filter(_can_round_up(overshoot))
    ).withColumns(
        {
            "copies": col("copies") + should_round_up.cast("int"),
            "turn": when(~should_round_up, col("turn")),
        }
    )
    ineligible = with_shortfall.filter(~_can_round_up(overshoot))
    return updated.select(units.columns).union(ineligible.select(units.columns))


def _with_cumulative_words(candidates: DataFrame) -> DataFrame:
    """Add ``reached``, the running word total per source, summed in range buckets to avoid skew."""
    bucketed = candidates.withColumn(
        "slice", floor(col("turn") * shuffle_partitions(candidates.sparkSession) / 4)
    )
    source_window = Window.partitionBy("source").orderBy("slice")
    bucket_totals = bucketed.groupBy("source", "slice").agg(
        F.sum("words").alias("words")
    )
    bucket_offset = (F.sum("words").over(source_window) - col("words")).alias("before")
    bucket_window = Window.partitionBy("source", "slice").orderBy("turn", *DOC_KEY)
    with_offsets = bucketed.join(
        bucket_totals.select("source", "slice", bucket_offset), ["source", "slice"]
    )
    return with_offsets.withColumn(
        "reached", col("before") + F.sum("words").over(bucket_window)
    )
