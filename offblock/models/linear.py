"""A linear model with one weight per named feature, scored with column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from offblock.folders import write_parquet
from offblock.functions.scores import sigmoid
from offblock.models.features import FeatureSpace

_WEIGHTS_SCHEMA = "slot int, feature_name string, weight double"

# Heuristic defaults used when no weights are given: delay risk increases with departure hour and
# distance, and decreases with the destination index.
HEURISTIC_WEIGHTS = {"dep_hour": 1 / 4, "distance": 1 / 1024}
HEURISTIC_FIRST_DEST_WEIGHT = -5.0
HEURISTIC_DEST_WEIGHT_STEP = -1 / 16


def classify(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 if above 0.5) from the log-odds in ``margin``."""
    margin = col("margin")
    return df.withColumns(
        {"probability": sigmoid(margin), "prediction": (margin > 0).cast("int")}
    )


def constant_array(values: Sequence[float]) -> Column:
    """Build a constant array of doubles, sent as a string to reach the JVM losslessly in one call."""
    return split(lit(",".join(map(str, values))), ",").cast("array<double>")


@dataclass(frozen=True)
class LinearModel:
    """A linear model over the unscaled features of a ``FeatureSpace``, with no intercept."""

    space: FeatureSpace
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) != self.space.size:
            raise ValueError(
                f"Expected one weight for each of {self.space.size} features, "
                f"got {len(self.weights)}"
            )

    @classmethod
    def given(
        cls, space: FeatureSpace, weights: Sequence[float] | None = None
    ) -> "LinearModel":
        """Create a model from ``weights``, defaulting to the heuristic weights."""
        if weights is None:
            weights = [HEURISTIC_WEIGHTS.get(name, 0.0) for name in space.numeric] + [
                HEURISTIC_FIRST_DEST_WEIGHT + HEURISTIC_DEST_WEIGHT_STEP * index
                for index in range(space.num_codes["dest"])
            ]
        return cls(space, tuple(map(float, weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``. Codes are read lazily from ``path`` at scoring time."""
        weights_df = spark.read.schema(_WEIGHTS_SCHEMA).parquet(path)
        weights = (
            weights_df.select("slot", "weight").toArrow().sort_by("slot")["weight"]
        )
        return cls(FeatureSpace.from_names(weights_df), tuple(weights.to_pylist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``table`` to a new directory; the feature names encode the destination index."""
        write_parquet(self.table(spark), path)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its ``slot``, ``feature_name`` and ``weight``."""
        weight = constant_array(self.weights)[col("slot")]
        return self.space.names(spark).withColumn("weight", weight)

    def code_weight(self, category: str) -> Column:
        """Look up the weight of a row's code by its index. Returns null for unseen codes."""
        slot = col(f"{category}_index") + self.space.slots(category).start
        return constant_array(self.weights)[slot]

    def margin(self) -> Column:
        """Compute the weighted sum of an indexed row's features without building a vector."""
        numeric_weights = zip(
            self.space.numeric, self.weights[: len(self.space.numeric)], strict=True
        )
        terms = [col(name) * weight for name, weight in numeric_weights if weight]
        return sum([*terms, *map(self.code_weight, self.space.num_codes)], lit(0.0))

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, which is null for unseen codes. Supports streaming DataFrames."""
        indexed_df = self.space.with_indexes(df)
        added_cols = set(indexed_df.columns) - set(df.columns)
        return indexed_df.withColumn("margin", self.margin()).drop(*added_cols)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, the ``probability`` of delay and the ``prediction``."""
        return classify(self.with_margin(df))
