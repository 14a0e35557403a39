"""Single-machine reference implementations of the library's Spark computations."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from offblock.models.features import NUMERIC_FEATURES, YEARLESS_FEATURES
from offblock.plans.sql import load_sql
from tests.compare import connect


def read(
    data_dir: str, query_name: str = "complete_flights", origin: str | None = None
) -> pd.DataFrame:
    """Run a named SQL query and return its flights with a ``label`` column."""
    with connect(data_dir) as connection:
        df = connection.sql(load_sql(query_name)).df()
    df = df.assign(label=(df.dep_delay > 15).astype(int))
    return df if origin is None else df[df.origin == origin].reset_index(drop=True)


def build_design_matrix(
    df: pd.DataFrame,
    categorical: Sequence[str] = ("dest",),
    numeric: Sequence[str] = NUMERIC_FEATURES,
) -> pd.DataFrame:
    """Build a dense feature matrix whose column names match the model's feature names."""
    one_hot = pd.get_dummies(df[list(categorical)], prefix_sep="=")
    return pd.concat([df[list(numeric)], one_hot], axis=1).astype(float)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - margins * labels))


def log_loss_from_probabilities(probabilities: pd.Series, labels: pd.Series) -> float:
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    )


def fit_logistic_weights(
    features: pd.DataFrame, labels: pd.Series, reg_param: float = 0.0
) -> np.ndarray:
    """Fit logistic regression without an intercept, using dense Newton steps with line search."""
    x, y = features.to_numpy(), labels.to_numpy()
    scale = np.maximum(np.abs(x).max(axis=0), 1)
    x = x / scale
    penalty = reg_param * x.var(axis=0)

    def objective(weights: np.ndarray) -> float:
        return log_loss(x @ weights, y) + penalty @ weights**2 / 2

    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) / len(y) + penalty * weights
        hessian = x.T * (p * (1 - p)) @ x / len(y) + np.diag(penalty)
        step = np.linalg.lstsq(hessian, -gradient, rcond=1e-14)[0]
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=objective
        )
        if objective(weights) - objective(best_weights) < 1e-10:
            break
        weights = best_weights
    return weights / scale


def min_log_loss(df: pd.DataFrame, categorical: Sequence[str] = ("dest",)) -> float:
    features = build_design_matrix(df, categorical)
    return log_loss(features @ fit_logistic_weights(features, df.label), df.label)


def simulate_daily_retraining(
    model: pd.DataFrame, archive: pd.DataFrame, feed: pd.DataFrame
) -> np.ndarray:
    """Predict probabilities for the feed, taking one dense Newton step after each received date."""
    weights = model.sort_values("slot").set_index("feature_name").weight
    num_numeric = len(YEARLESS_FEATURES)

    def compute_derivatives(df: pd.DataFrame) -> tuple:
        x = build_design_matrix(df, numeric=YEARLESS_FEATURES).reindex(
            columns=weights.index, fill_value=0
        )
        p = sigmoid(x @ weights)
        hessian_weights = np.maximum(p * (1 - p), abs(p - df.label) / 100)
        return p, x.T @ (p - df.label), (x.T * hessian_weights) @ x

    precision = 0.2 * compute_derivatives(archive)[2]
    probabilities = pd.Series(np.nan, feed.index)
    previous_day = feed.received_date.min()
    for day, day_df in feed.groupby("received_date"):
        mean_dest_weight = np.average(
            weights.iloc[num_numeric:], weights=np.diag(precision)[num_numeric:] + 4
        )
        names = list(dict.fromkeys([*weights.index, *("dest=" + day_df.dest)]))
        weights = weights.reindex(names, fill_value=mean_dest_weight)
        precision = precision.reindex(index=names, columns=names, fill_value=0)
        probabilities[day_df.index], gradient, hessian = compute_derivatives(day_df)
        precision = precision * 0.5 ** ((day - previous_day).days / 90) + hessian
        damping = [4 * (len(names) - num_numeric)] * num_numeric + [4] * (
            len(names) - num_numeric
        )
        weights, previous_day = (
            weights - np.linalg.solve(precision + np.diag(damping), gradient),
            day,
        )
    return probabilities.to_numpy()


def confusion_counts(labels: pd.Series, predictions: pd.Series) -> tuple[int, ...]:
    """Return the confusion matrix counts as (tp, tn, fp, fn)."""
    cells = ((1, 1), (0, 0), (0, 1), (1, 0))
    return tuple(int(((labels == a) & (predictions == b)).sum()) for a, b in cells)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of (delayed, on-time) flight pairs ranked correctly."""
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(differences).mean() + 1) / 2)


def page_rank(flights: pd.DataFrame, iterations: int = 20) -> dict[str, float]:
    airports = sorted({*flights.origin, *flights.dest})
    delayed = flights[(flights.label == 1) & (flights.origin != flights.dest)]
    counts = pd.crosstab(delayed.origin, delayed.dest).reindex(
        index=airports, columns=airports, fill_value=0
    )
    transition_matrix = counts.to_numpy(dtype=float, copy=True)
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    ranks = np.full(len(airports), 1 / len(airports))
    for _ in range(iterations):
        ranks = 0.15 / len(airports) + 0.85 * ranks @ transition_matrix
    return dict(zip(airports, ranks, strict=True))


def shortest_paths(
    edge_costs: dict[tuple[str, str], float], source: str
) -> dict[str, float]:
    """Compute shortest path costs from ``source`` using Dijkstra's algorithm."""
    distances, queue = {}, [(0.0, source)]
    while queue:
        distance, airport = heapq.heappop(queue)
        if airport not in distances:
            distances[airport] = distance
            for (origin, dest), cost in edge_costs.items():
                if origin == airport:
                    heapq.heappush(queue, (distance + cost, dest))
    return distances
