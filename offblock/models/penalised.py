"""L2-regularised logistic models without an intercept, fitted together on the same examples.

Spark ML handles an uncentred feature such as the year only when it fits an intercept, which changes
the model under regularisation. This module uses Newton's method instead. A single pass, without
duplicating or shuffling the examples, yields one small row of sums per model and destination.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from offblock.models import newton
from offblock.models.features import FeatureSpace
from offblock.models.linear import LinearModel
from offblock.workspace import scratch


class Trial(NamedTuple):
    """Settings for a fit that minimises the mean loss, excluding ``held_fold``, plus an L2 penalty.

    The penalty is ``reg_param`` / 2 times the sum of squared weights, with each weight first scaled
    by its feature's standard deviation.
    """

    reg_param: float
    held_fold: int | None = None


def _batch_sums(
    trials: Sequence[Trial],
    weights: Mapping[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's ``newton.Sums`` per trial and destination, flattened into one array."""
    for batch in batches:
        dests, folds, *columns = (
            column.to_numpy() for column in batch.sort_by("dest_index")
        )
        matrix = np.column_stack(columns).astype(float)
        for trial_id, trial_weights in weights.items():
            if (train_mask := folds != trials[trial_id].held_fold).any():
                dest_ids, offsets = np.unique(dests[train_mask], return_index=True)
                per_dest = np.split(matrix[train_mask], offsets[1:])
                sums = newton.Sums.from_examples(per_dest, trial_weights[dest_ids])
                flat = np.column_stack(
                    [part.reshape(len(dest_ids), -1) for part in sums]
                )
                columns = [
                    np.full(len(dest_ids), trial_id),
                    dest_ids,
                    newton.from_matrix(flat),
                ]
                yield pa.record_batch(columns, ["trial", "dest_index", "sums"])


def _aggregate_trial_sums(
    df: DataFrame, trials: Sequence[Trial], weights: Mapping[int, np.ndarray], dim: int
) -> Iterator[tuple[int, np.ndarray, newton.Sums]]:
    """Yield (trial index, destination indexes, per-destination sums) for each non-empty trial."""
    sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(2 + dim + dim**2))
    partial_sums = df.mapInArrow(
        partial(_batch_sums, trials, weights),
        "trial bigint, dest_index int, sums array<double>",
    )
    totals = partial_sums.groupBy("trial", "dest_index").agg(
        expr(f"array({sum_exprs}) AS sums")
    )
    table = totals.toArrow().sort_by("dest_index")
    for trial_id in table["trial"].unique().to_pylist():
        rows = table.filter(table["trial"].to_numpy() == trial_id)
        sums = newton.to_matrix(rows["sums"])
        gradient = sums[:, 2 : 2 + dim]
        hessians = sums[:, 2 + dim :].reshape(-1, dim, dim)
        yield trial_id, rows["dest_index"].to_numpy(), newton.Sums(
            *sums.T[:2], gradient, hessians
        )


def fit_trials(
    space: FeatureSpace,
    examples: DataFrame,
    trials: Sequence[Trial],
    max_iterations: int,
) -> list[LinearModel]:
    """Fit one model per trial on ``examples``, which must have a ``fold`` column.

    A destination with no training examples gets the flight-weighted mean destination coefficient.
    """
    if list(space.num_codes) != ["dest"]:
        raise ValueError("A penalised model takes the destination as its only code")
    shape = (space.num_codes["dest"], len(space.numeric) + 1)
    columns = [
        "dest_index",
        "fold",
        *space.numeric,
        lit(1).alias("one"),
        "label",
        "copies",
    ]
    pending = {trial_id: np.zeros(shape) for trial_id in range(len(trials))}
    searches = {}
    best_weights = [np.zeros(space.size) for _ in trials]
    with scratch(examples.sparkSession) as materialize:
        df = materialize(
            space.with_indexes(examples).sortWithinPartitions("dest").select(columns)
        )
        for _ in range(max_iterations):
            current, pending = pending, {}
            for trial_id, dests, sums in _aggregate_trial_sums(
                df, trials, current, shape[1]
            ):
                search = searches[trial_id] = (
                    searches[trial_id].advance(sums)
                    if trial_id in searches
                    else newton.Search.start(sums, trials[trial_id].reg_param)
                )
                estimate = search.weights if search.finished else search.accepted
                dest_weights = np.full(
                    shape[0], np.average(estimate[:, -1], weights=sums.copies)
                )
                dest_weights[dests] = estimate[:, -1]
                best_weights[trial_id] = np.concatenate(
                    (estimate[0, :-1], dest_weights)
                )
                if not search.finished:
                    pending[trial_id] = np.zeros(shape)
                    pending[trial_id][dests] = search.weights
            if not pending:
                break
    return [LinearModel.given(space, weights) for weights in best_weights]
