"""Fit one logistic regression per group, such as per airport, in parallel.

Spark ML would fit them sequentially. Here, each small group is fitted within a single task. Large
groups stay distributed: they share one pass per iteration, and the solver task receives only their
per-destination derivative sums. Both paths take the same Newton steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from offblock.models import newton
from offblock.models.features import NUMERIC_FEATURES
from offblock.models.linear import classify
from offblock.models.training import MAX_ITERATIONS
from offblock.workspace import JoinSide, broadcast_if_small, checkpoint

MAX_EXAMPLES_PER_TASK = 200_000

_FITTED_SCHEMA = "dest string, copies bigint, weights array<double>"
_SOLVER_STATE_SCHEMA = f"{_FITTED_SCHEMA}, accepted array<double>, penalty array<double>, objective double, finished boolean"


@dataclass(frozen=True)
class GroupedModels:
    """One logistic model without intercept for each combination of ``keys``."""

    keys: tuple[str, ...]
    numeric: tuple[str, ...]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        keys: Sequence[str],
        numeric: Sequence[str] = NUMERIC_FEATURES,
        max_iterations: int = MAX_ITERATIONS,
        max_examples_per_task: int = MAX_EXAMPLES_PER_TASK,
    ) -> "GroupedModels":
        """Fit all models. ``examples`` is scanned several times and should be materialized.

        A key named ``reg_param`` sets its models' L2 penalty, which applies to each weight times
        its feature's standard deviation.
        """
        keys = list(keys)
        examples = examples.select(*keys, "dest", *numeric, "label", "copies")
        group_sizes = examples.groupBy(keys).count()
        large_groups = JoinSide.of(
            group_sizes.filter(col("count") > max_examples_per_task), keys
        )
        weights = (
            examples.join(large_groups.for_join(), keys, "anti")
            .groupBy(keys)
            .applyInArrow(
                lambda group: _fit_locally(group, keys, numeric, max_iterations),
                _build_keyed_schema(examples, keys, _FITTED_SCHEMA),
            )
        )
        if not large_groups.is_empty:
            large_group_examples = examples.join(large_groups.for_join(), keys, "semi")
            weights = weights.unionByName(
                _fit_distributed(large_group_examples, keys, numeric, max_iterations)
            )
        return cls(tuple(keys), tuple(numeric), checkpoint(weights))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` using each group's model, if any.

        Unseen destinations fall back to the mean weight over the model's training flights.
        """
        mean_weights_sql = ", ".join(
            f"sum(weights[{slot}] * copies) / sum(copies)"
            for slot in range(len(self.numeric) + 1)
        )
        fallback_weights = self.weights.groupBy(*self.keys).agg(
            expr(f"array({mean_weights_sql}) AS typical")
        )
        return classify(
            df.join(
                broadcast_if_small(self.weights.drop("copies")),
                [*self.keys, "dest"],
                "left",
            )
            .join(broadcast_if_small(fallback_weights), list(self.keys), "left")
            .withColumn("weights", coalesce("weights", "typical"))
            .select(*df.columns, newton.margin(self.numeric).alias("margin"))
        )


def _build_keyed_schema(
    examples: DataFrame, keys: Sequence[str], value_ddl: str
) -> StructType:
    return StructType([*examples.select(*keys).schema, *StructType.fromDDL(value_ddl)])


def _reg_param(group: pa.Table) -> float:
    return group["reg_param"][0].as_py() if "reg_param" in group.column_names else 0.0


def _fit_locally(
    group: pa.Table, keys: Sequence[str], numeric: Sequence[str], max_iterations: int
) -> pa.Table:
    """Fit one small group's model in memory, running all iterations in a single task."""
    group = group.sort_by("dest").append_column("one", [np.ones(len(group))])
    dests = group["dest"].to_numpy()
    dest_offsets = np.flatnonzero(np.append(True, dests[1:] != dests[:-1]))
    matrix = np.column_stack(
        [group[name] for name in (*numeric, "one", "label", "copies")]
    )
    examples_by_dest = np.split(matrix, dest_offsets[1:])

    sums = newton.Sums.from_examples(
        examples_by_dest, np.zeros((len(dest_offsets), len(numeric) + 1))
    )
    state = newton.Search.start(sums, _reg_param(group))
    for _ in range(max_iterations - 1):
        if state.finished:
            break
        state = state.advance(
            newton.Sums.from_examples(examples_by_dest, state.weights)
        )
    return (
        group.select([*keys, "dest"])
        .take(dest_offsets)
        .append_column("copies", [sums.copies.astype(np.int64)])
        .append_column("weights", newton.from_matrix(state.accepted))
    )


def _fit_distributed(
    examples: DataFrame,
    keys: Sequence[str],
    numeric: Sequence[str],
    max_iterations: int,
) -> DataFrame:
    """Fit the large groups, with one pass per iteration over those that have not converged."""
    join_keys = [*keys, "dest"]
    schema = _build_keyed_schema(examples, keys, _SOLVER_STATE_SCHEMA)
    sums = newton.derivative_sums(
        examples.withColumn("margin", lit(0.0)), keys, numeric
    )
    converged_dfs = []
    for iteration in count(1):
        state_df = sums.groupBy(*keys).applyInArrow(
            lambda group: _run_solver_step(group, keys), schema
        )
        states = JoinSide.of(state_df, where=~col("finished"))
        if states.is_empty or iteration == max_iterations:
            break
        converged_dfs.append(states.rows.filter("finished"))
        active_df = states.for_join().drop("copies")
        scored_df = examples.join(active_df, join_keys).withColumn(
            "margin", newton.margin(numeric)
        )
        sums = newton.derivative_sums(scored_df, keys, numeric).join(
            active_df, join_keys
        )
    return reduce(DataFrame.unionByName, converged_dfs, states.rows).select(
        *join_keys, "copies", col("accepted").alias("weights")
    )


def _run_solver_step(group: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Run one iteration for a large group from its derivative sums and any previous solver state."""
    sums = newton.Sums.from_table(group)
    matrix_fields = ("weights", "accepted", "penalty")
    scalar_fields = ("objective", "finished")
    if "weights" in group.column_names:
        state = newton.Search(
            **{name: newton.to_matrix(group[name]) for name in matrix_fields},
            **{name: group[name][0].as_py() for name in scalar_fields},
        ).advance(sums)
    else:
        state = newton.Search.start(sums, _reg_param(group))
    return pa.table(
        {name: group[name] for name in (*keys, "dest", "copies")}
        | {name: newton.from_matrix(getattr(state, name)) for name in matrix_fields}
        | {name: np.full(len(group), getattr(state, name)) for name in scalar_fields}
    )
