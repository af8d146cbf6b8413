"""Distributed solver for sparse linear systems, such as the values of a discounted Markov chain.

A system is a table of terms ``(state, next, weight)``: the value of a state is the sum of
``weight`` times the value of ``next`` over its terms. Every state has one constant term, whose
``next`` is null, so a table containing only constant terms is a solution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.numbers import null_as_false, null_as_zero
from renewcast.runtime import materialize_as_parquet

_MAX_SQUARED_TERMS = 2_000_000


def substitute_terms(terms: DataFrame, definitions: DataFrame) -> DataFrame:
    """Replace each ``next`` in ``terms`` with that state's terms from ``definitions``."""
    substitutions = definitions.select(
        F.col("state").alias("next"),
        F.col("next").alias("after"),
        F.col("weight").alias("factor"),
    )
    return (
        terms.join(substitutions, "next", "left")
        .groupBy("state", F.col("after").alias("next"))
        .agg(F.sum(F.col("weight") * F.coalesce("factor", F.lit(1.0))).alias("weight"))
    )


def solve(terms: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Solve the system, with error bounded by ``tolerance`` times the solution's largest value.

    Each state's non-constant weights must be positive and sum to less than 1. The largest such sum
    is the contraction factor, by which each iteration shrinks the error. Substituting the system
    into itself squares that factor, and is repeated while the system stays sparse; fixed-point
    iteration then runs until convergence.
    """
    terms = _eliminate_self_loops(terms)
    while (
        factor := _contraction_factor(terms)
    ) > tolerance and _count_substitution_rows(terms) <= _MAX_SQUARED_TERMS:
        terms = _eliminate_self_loops(substitute_terms(terms, terms))
    values = terms.filter(F.isnull("next"))
    error = factor
    while error > tolerance:
        previous_values = values
        values = materialize_as_parquet(substitute_terms(terms, values), "values")
        error = factor / (1 - factor) * _relative_change(previous_values, values)
    return values


def _eliminate_self_loops(terms: DataFrame) -> DataFrame:
    """Remove self-loops by solving each equation for its own state."""
    is_loop = null_as_false(F.col("next") == F.col("state"))
    loop_weight = null_as_zero(
        F.sum(F.when(is_loop, F.col("weight"))).over(Window.partitionBy("state"))
    )
    return materialize_as_parquet(
        terms.withColumn("weight", F.col("weight") / (1 - loop_weight)).filter(
            ~is_loop
        ),
        "terms",
    )


def _contraction_factor(terms: DataFrame) -> float:
    weight_sums = (
        terms.filter(F.isnotnull("next"))
        .groupBy("state")
        .agg(F.sum("weight").alias("sum"))
    )
    factor = weight_sums.agg(null_as_zero(F.max("sum"))).first()[0]
    if factor >= 1:
        raise ValueError("The weights of a state must sum to less than 1.")
    return factor


def _count_substitution_rows(terms: DataFrame) -> int:
    """Count the rows needed to substitute the system into itself, without generating them."""
    out_degrees = terms.groupBy(F.col("state").alias("next")).count()
    return terms.join(out_degrees, "next").agg(null_as_zero(F.sum("count"))).first()[0]


def _relative_change(previous_values: DataFrame, values: DataFrame) -> float:
    joined = values.join(
        previous_values.select("state", F.col("weight").alias("former")), "state"
    )
    max_change = F.max(F.abs(F.col("weight") - F.col("former")))
    return joined.agg(
        null_as_zero(F.try_divide(max_change, F.max(F.abs("weight"))))
    ).first()[0]
