"""Online logistic regression that updates incrementally without retaining its examples.

Alongside its weights, the model keeps the accumulated Hessian of the loss, which acts as the
posterior precision. Weights stay fixed within a day while that day's derivatives accumulate. When a
later day begins, the weights take one Newton step using the accumulated Hessian (an online Laplace
approximation). The Hessian decays exponentially, so the model adapts to concept drift.

Since only sums are kept, results do not depend on how the feed is split into batches. Late-arriving
flights count toward the current day.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, transform

from offblock.models import newton
from offblock.models.features import FeatureSpace
from offblock.models.linear import LinearModel, classify, constant_array
from offblock.models.training import TrainingSet, train_delay_model
from offblock.workspace import JoinSide, Store

POSTERIOR_SCHEMA = (
    "dest string, weight double, gradient array<double>, curvature array<double>, "
    "day int, typical array<double>"
)

# Minimum precision per destination, equivalent to 16 observations at p = 0.5.
# It keeps a new destination's first few flights from dominating its weight.
_MIN_CURVATURE = 4.0


def _sums(terms: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'sum({term})' for term in terms)})")


@dataclass(frozen=True)
class Belief:
    """The model's approximate posterior as of ``day``, in days since the Unix epoch.

    ``dests`` holds each destination's ``weight``, accumulated ``curvature`` and current-day
    ``gradient``, and is never collected to the driver. ``typical`` holds the numeric weights,
    followed by the initial weight for new destinations.
    """

    numeric: tuple[str, ...]
    dests: DataFrame
    typical: tuple[float, ...]
    day: int | None = None

    @classmethod
    def fit(cls, training: TrainingSet, prior_weight: float) -> "Belief":
        """Fit on historical flights, weighting each as ``prior_weight`` new flights."""
        model = train_delay_model(training)
        space = training.space
        sums = newton.derivative_sums(
            model.with_margin(training.examples), [], space.numeric
        )
        dests = space.with_indexes(sums).select(
            "dest",
            model.code_weight("dest").alias("weight"),
            transform("gradient", lambda _: lit(0.0)).alias("gradient"),
            transform("curvature", lambda x: x * prior_weight).alias("curvature"),
        )
        return cls(space.numeric, dests, model.weights[: len(space.numeric) + 1])

    @classmethod
    def from_table(cls, df: DataFrame, numeric: Sequence[str]) -> "Belief":
        """Restore a posterior from the output of ``table``."""
        day, default_weights = df.select("day", "typical").first()
        return cls(
            tuple(numeric), df.drop("day", "typical"), tuple(default_weights), day
        )

    def table(self) -> DataFrame:
        """Return the full posterior as a DataFrame matching ``POSTERIOR_SCHEMA``."""
        day = lit(self.day).cast("int")
        default_weights = constant_array(self.typical)
        return self.dests.withColumns({"day": day, "typical": default_weights})

    def as_model(self) -> LinearModel:
        """Return a model for batch scoring, with the current day's pending update applied."""
        updated = self._stepped()
        space = FeatureSpace.fit(
            updated.dests.withColumn("copies", lit(1)), numeric=self.numeric
        )
        indexed_df = space.with_indexes(updated.dests).select("dest_index", "weight")
        weights = indexed_df.toArrow().sort_by("dest_index")["weight"].to_pylist()
        return LinearModel.given(space, [*updated.typical[:-1], *weights])

    def _stepped(self) -> "Belief":
        """Take a step as in ``newton.solve_newton_step``, eliminating indicators by aggregation."""
        dest_slot = len(self.numeric)
        hessian = {}
        for packed_index, (i, j) in enumerate(
            combinations_with_replacement(range(dest_slot + 1), 2)
        ):
            floor = _MIN_CURVATURE if i == j else 0
            hessian[i, j] = hessian[j, i] = f"(curvature[{packed_index}] + {floor})"
        dest_diag = hessian[dest_slot, dest_slot]
        numeric_slots = range(dest_slot)
        means = [f"{hessian[i, dest_slot]} / {dest_diag}" for i in numeric_slots]
        schur_terms = [
            f"{hessian[i, j]} - {means[i]} * {hessian[j, dest_slot]}"
            for i in numeric_slots
            for j in numeric_slots
        ]
        schur, rhs, cross_terms, (weighted_sum, total_precision) = self.dests.agg(
            _sums(schur_terms),
            _sums(
                [
                    f"{means[i]} * gradient[{dest_slot}] - gradient[{i}]"
                    for i in numeric_slots
                ]
            ),
            _sums([hessian[i, dest_slot] for i in numeric_slots]),
            _sums([f"{dest_diag} * weight - gradient[{dest_slot}]", dest_diag]),
        ).first()
        step = np.linalg.solve(np.reshape(schur, (dest_slot, dest_slot)), rhs)
        correction = sum(
            expr(means[i]) * constant_array(step)[i] for i in numeric_slots
        )
        dests = self.dests.withColumns(
            {
                "weight": expr(f"weight - gradient[{dest_slot}] / {dest_diag}")
                - correction,
                "gradient": constant_array([0.0] * (dest_slot + 1)),
            }
        )
        # New destinations start at the precision-weighted mean of the updated destination weights.
        default_weights = (
            *(self.typical[:-1] + step),
            (weighted_sum - step @ cross_terms) / total_precision,
        )
        return replace(self, dests=dests, typical=tuple(map(float, default_weights)))

    def on_day(self, day: int, half_life_days: float) -> "Belief":
        """Return the posterior for scoring ``day``, updated and decayed if the day has advanced."""
        if self.day is not None and day <= self.day:
            return self
        decay = 1.0 if self.day is None else 0.5 ** ((day - self.day) / half_life_days)
        updated = self._stepped()
        decayed_curvature = transform("curvature", lambda x: x * decay)
        return replace(
            updated,
            dests=updated.dests.withColumn("curvature", decayed_curvature),
            day=day,
        )

    def with_margin(self, examples: DataFrame) -> DataFrame:
        """Add the log-odds of each example as ``margin``."""
        weights = JoinSide.of_stored(self.dests, ["dest", "weight"]).for_join()
        default_weights = constant_array(self.typical)
        terms = (col(name) * default_weights[i] for i, name in enumerate(self.numeric))
        margin = sum(
            terms, coalesce("weight", default_weights[len(self.numeric)])
        ).alias("margin")
        return examples.join(weights, "dest", "left").select(*examples.columns, margin)

    def having_seen(self, scored_df: DataFrame, store: Store) -> "Belief":
        """Return the posterior after accumulating the derivatives of ``with_margin`` output."""
        dim = len(self.typical)
        array_sizes = {"gradient": dim, "curvature": dim * (dim + 1) // 2}
        sums = newton.derivative_sums(scored_df, [], self.numeric).select(
            "dest", *array_sizes
        )
        combined_df = self.dests.unionByName(sums, allowMissingColumns=True)
        dests = combined_df.groupBy("dest").agg(
            coalesce(F.max("weight"), constant_array(self.typical)[dim - 1]).alias(
                "weight"
            ),
            *(
                _sums([f"{name}[{i}]" for i in range(n)]).alias(name)
                for name, n in array_sizes.items()
            ),
        )
        return replace(self, dests=store(dests))


def predict_then_update(
    posterior: Belief, examples: DataFrame, half_life_days: float, store: Store
) -> tuple[DataFrame, Belief]:
    """Score and then train on each day's examples. Return the predictions and updated posterior.

    ``examples`` must have a ``day`` column. Each is scored with weights learned from earlier days,
    so there is no label leakage. Both results read from tables materialized by ``store``.
    """
    examples = store(examples.sortWithinPartitions("day"))
    scored_dfs = [examples.limit(0).withColumn("margin", lit(0.0))]
    for (day,) in sorted(examples.select("day").distinct().collect()):
        posterior = posterior.on_day(day, half_life_days)
        scored_dfs.append(posterior.with_margin(examples.filter(col("day") == day)))
        posterior = posterior.having_seen(scored_dfs[-1], store)
    return classify(reduce(DataFrame.union, scored_dfs)), posterior
