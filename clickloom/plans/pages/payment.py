"""Page value, measured as the probability that a visit ends in a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from clickloom.functions.numbers import total
from clickloom.functions.times import period_index
from clickloom.operators.joins import join_summary
from clickloom.operators.sequences import SLICE_WIDTH
from clickloom.plans.actions import action_kinds, session_actions
from clickloom.plans.pages.moves import (
    SESSION,
    STEP_ORDER,
    link_steps,
    page_moves,
    page_steps,
)
from clickloom.sources.scratch import IterationState, materialize
from clickloom.sources.tables import read_actions

_ITERATIONS_PER_CHECK = 6


def count_page_outcomes(actions: DataFrame) -> DataFrame:
    """Count actions up to each session's first payment by ``page_id`` and outcome: payment, ``next_page`` or exit.

    The first payment is joined back on session and time slice, so a crawler's session cannot skew a single task.
    """
    order_columns = [*STEP_ORDER, "pays"]
    join_keys = [*SESSION, "slice"]
    derived_columns = {
        "pays": action_kinds()["pay"],
        "slice": period_index(col("second"), SLICE_WIDTH),
    }
    steps = page_steps(
        session_actions(actions).withColumns(derived_columns), [*join_keys, "pays"]
    )
    payments = steps.groupBy(*join_keys).agg(
        F.min(when(col("pays"), struct(*order_columns))).alias("payment")
    )
    first_payments = payments.withColumn(
        "payment", F.min("payment").over(Window.partitionBy(*SESSION))
    )
    truncated_steps = (
        join_summary(steps, first_payments, join_keys)
        .filter(col("payment").isNull() | (struct(*order_columns) <= col("payment")))
        .withColumn("views", expr("if(pays, 1, views)"))
    )
    return (
        page_moves(
            link_steps(truncated_steps.drop("payment", "slice"), order=order_columns)
        )
        .groupBy(
            col("from_page").alias("page_id"), "pays", col("to_page").alias("next_page")
        )
        .agg(F.sum("moves").alias("actions"))
    )


def compute_payment_probabilities(
    outcomes: DataFrame, tolerance: float = 5e-5
) -> DataFrame:
    """Solve the absorbing Markov chain defined by the outcome counts, to a relative error of ``tolerance``.

    Each iteration advances every page by one transition. ``gain`` is the probability of paying at exactly that
    transition, ``paid`` is the cumulative gain, and ``under_way`` is the probability that the visit continues. The
    updates avoid subtraction, so small probabilities stay precise and a page that cannot reach a payment is exactly 0.
    """
    page_window = Window.partitionBy("page_id")
    # Self-loops only delay the outcome. Zero their weight so that repeated reloads (e.g. kiosks) add no iterations.
    weight = when(col("next_page") == col("page_id"), 0).otherwise(col("actions"))
    chain_columns = {
        "action_count": F.sum("actions").over(page_window),
        "chance": weight / F.sum(weight).over(page_window),
    }
    chain = materialize(outcomes.withColumns(chain_columns))

    state = IterationState()
    previous_positive_count = None
    estimates = chain.groupBy("page_id").agg(
        total(col("chance"), col("pays")).alias("gain")
    )
    estimates = estimates.withColumns({"paid": col("gain"), "under_way": lit(1.0)})
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            estimates = _iterate_chain(chain, estimates)
        estimates = state.advance(estimates)
        lower, upper = _remainder_bounds(estimates)
        positive_count, max_relative_gap = estimates.agg(
            count_if(col("paid") > 0), F.max(try_divide(upper - lower, "paid"))
        ).first()
        # If no new page became positive since the last check, pages still at 0 will remain at 0.
        if (
            positive_count == previous_positive_count
            and (max_relative_gap or 0) <= 2 * tolerance
        ):
            break
        previous_positive_count = positive_count
    pay_probability = when(
        col("paid") > 0, least(col("paid") + (lower + upper) / 2, lit(1.0))
    ).otherwise(0.0)
    action_counts = chain.select("page_id", "action_count").distinct()
    return action_counts.join(
        estimates.select("page_id", pay_probability.alias("pay_probability")), "page_id"
    )


def page_payment_probability(spark: SparkSession, source: str) -> DataFrame:
    """Report the probability per page that a visitor pays before exiting, based on the observed transitions."""
    return compute_payment_probabilities(
        count_page_outcomes(read_actions(spark, source))
    )


def _iterate_chain(chain: DataFrame, estimates: DataFrame) -> DataFrame:
    """Run one iteration, setting each page's estimates to their expected values over its successor pages."""

    def expected_value(value: Column) -> Column:
        return total(col("chance") * value)

    pay_indicator = col("pays").cast("double")
    successors = join_summary(
        chain, estimates.withColumnRenamed("page_id", "next_page"), "next_page", "left"
    )
    return successors.groupBy("page_id").agg(
        expected_value(col("gain")).alias("gain"),
        expected_value(
            col("gain_before") if "gain_before" in estimates.columns else pay_indicator
        ).alias("gain_before"),
        expected_value(coalesce("paid", pay_indicator)).alias("paid"),
        expected_value(col("under_way")).alias("under_way"),
    )


def _remainder_bounds(estimates: DataFrame) -> tuple[Column, Column]:
    """Return lower and upper bounds on the total that further iterations would add to ``paid``.

    If the last iteration scaled every page's gain by a ratio within some range, so will every later one. The two
    geometric series coincide once the chain has mixed (the start page no longer matters), long before full absorption.
    """
    gain_ratio = when(col("gain_before") > 0, col("gain") / col("gain_before")).when(
        col("gain") > 0, 1.0
    )
    min_ratio, max_ratio = (
        bound or 0
        for bound in estimates.agg(F.min(gain_ratio), F.max(gain_ratio)).first()
    )

    def sum_geometric_tail(ratio: float) -> Column:
        return col("gain") * lit(ratio / (1 - ratio) if ratio < 1 else None)

    return coalesce(sum_geometric_tail(min_ratio), lit(0.0)), least(
        sum_geometric_tail(max_ratio), "under_way"
    )
