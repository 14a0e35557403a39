"""Build labelled examples from flights and define their feature vector layout.

Each example has a ``label`` and a sample weight, ``copies``: the number of flights it represents.
All counts and fits use this weight, so aggregating duplicate examples does not change any result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat_ws,
    desc,
    floor,
    get,
    isnotnull,
    lit,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from offblock.functions.delay import is_delayed
from offblock.operators.cleaning import with_departure_hour
from offblock.operators.ordering import range_partition
from offblock.partitions import repartition_if_large
from offblock.sources.tables import create_literal_df
from offblock.workspace import JoinSide, materialize, estimate_row_bytes

# The delay model's unscaled numeric features, in slot order.
NUMERIC_FEATURES = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "dep_hour",
    "distance",
)

# Features that generalize to years outside the training data.
YEARLESS_FEATURES = tuple(name for name in NUMERIC_FEATURES if name != "flight_year")

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.7
DEFAULT_SEED = 42


def labeled_examples(flights: DataFrame) -> DataFrame:
    """Add ``dep_hour``, ``label`` (1 if delayed) and ``copies`` (always 1) to complete flights."""
    return with_departure_hour(flights).withColumns(
        {"label": is_delayed().cast("int"), "copies": lit(1).cast("bigint")}
    )


def _hash_to_unit_interval(key: str, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def train_test_split(
    df: DataFrame,
    key: str,
    train_fraction: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name`` ('train' or 'test') based on a hash of each row's unique ``key``.

    Unlike ``randomSplit``, the result is independent of row order, partitioning and task retries.
    """
    return df.withColumn(
        "split_name",
        when(_hash_to_unit_interval(key, seed) < train_fraction, TRAIN).otherwise(TEST),
    )


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``, using the same hash as ``train_test_split``."""
    return df.withColumn("fold", floor(_hash_to_unit_interval(key, seed) * num_folds))


def aggregate_duplicates(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and label, returning total ``copies`` and weighted mean ``dep_delay``.

    Days, hours and routes have bounded cardinality, so beyond some size more flights only increase
    ``copies``, and the cost of each training pass stops growing with the archive.
    """
    return examples.groupBy(*columns, "label").agg(
        F.sum("copies").alias("copies"),
        (
            F.sum(col("dep_delay").cast("double") * col("copies")) / F.sum("copies")
        ).alias("dep_delay"),
    )


def materialize_aggregated_examples(
    examples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Materialize ``aggregate_duplicates`` for columns with more groups than fit in one task."""
    return materialize(
        aggregate_duplicates(repartition_if_large(examples, *columns, "label"), columns)
    )


def index_category(examples: DataFrame, category: str = "dest") -> DataFrame:
    """Return each code in a column with ``num_flights`` and a 0-based index, most frequent first."""
    space = FeatureSpace.fit(examples, [category], numeric=())
    index_df = space.codes.rows.select("code", "num_flights", "slot")
    return index_df.toDF(category, "num_flights", f"{category}_index")


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: the numeric features, then one indicator slot per known code.

    ``codes`` is a distributed lookup table of ``category``, ``code`` and ``slot``, so it supports
    any cardinality. ``num_codes`` holds the cardinality of each categorical column. The one-hot
    encoding drops no indicator and reserves none for unknown codes.
    """

    numeric: tuple[str, ...]
    num_codes: Mapping[str, int]
    codes: JoinSide

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str] = ("dest",),
        numeric: Sequence[str] = NUMERIC_FEATURES,
    ) -> "FeatureSpace":
        """Assign slots to each column's codes in one pass, by descending frequency, then by code."""
        return cls.fit_and_count(examples, categories, numeric, {})[0]

    @classmethod
    def fit_and_count(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        numeric: Sequence[str],
        conditions: Mapping[str, Column],
    ) -> tuple["FeatureSpace", dict[str, int]]:
        """Fit the feature space and count the flights matching each condition in the same pass."""
        count_cols = {"num_flights": col("copies")} | {
            name: when(condition, col("copies")).otherwise(0)
            for name, condition in conditions.items()
        }
        sum_exprs = [F.sum(name).alias(name) for name in count_cols]
        codes = examples.withColumns(count_cols).unpivot(
            [*count_cols], [*categories], "category", "code"
        )
        category_order = array_position(lit([*categories]), col("category"))
        sorted_codes = range_partition(
            codes.groupBy("category", "code").agg(*sum_exprs),
            [category_order, desc("num_flights"), "code"],
        )
        stats_df = sorted_codes.groupBy("part", "category").agg(
            F.min("row").alias("first_row"),
            F.count("*").alias("num_codes"),
            F.sum(estimate_row_bytes(sorted_codes.schema)).alias("num_bytes"),
            *sum_exprs,
        )
        # Safe to collect: about one row per partition, regardless of the number of codes.
        partition_stats = sorted(stats_df.collect(), key=lambda row: row.first_row)

        num_codes = dict.fromkeys(categories, 0)
        offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
        for row in partition_stats:
            offsets[row.part] = len(numeric) + sum(num_codes.values()) - row.first_row
            num_codes[row.category] += row.num_codes
        slots_df = sorted_codes.withColumn(
            "slot", (col("row") + lit(offsets)[col("part")]).cast("int")
        )
        num_bytes = sum(row.num_bytes for row in partition_stats)
        lookup = JoinSide(
            slots_df, slots_df.select("category", "code", "slot"), num_bytes
        )
        totals = {
            name: sum(row[name] for row in partition_stats) // len(categories)
            for name in conditions
        }
        return cls(tuple(numeric), num_codes, lookup), totals

    @classmethod
    def from_names(cls, names_df: DataFrame) -> "FeatureSpace":
        """Rebuild a feature space from the persisted output of ``names``."""
        name_parts = split("feature_name", "=", 2)
        features = names_df.select(
            name_parts[0].alias("category"), get(name_parts, 1).alias("code"), "slot"
        )
        column_stats = (
            features.groupBy("category").agg(F.min("slot"), F.count("code")).collect()
        )
        counts = {
            name: count
            for name, _, count in sorted(column_stats, key=lambda row: row[1])
        }
        return cls(
            tuple(name for name, count in counts.items() if not count),
            {name: count for name, count in counts.items() if count},
            JoinSide.of_stored(features.filter(isnotnull("code"))),
        )

    def names(self, spark: SparkSession) -> DataFrame:
        """Return each ``slot`` with its ``feature_name``, such as 'dep_hour' or 'dest=CLE'."""
        numeric_df = create_literal_df(
            spark, [*enumerate(self.numeric)], "slot int, feature_name string"
        )
        return numeric_df.union(
            self.codes.rows.select("slot", concat_ws("=", "category", "code"))
        )

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(self.num_codes.values())

    def slots(self, category: str) -> range:
        """Return the slot range of a categorical column's indicators."""
        preceding = list(self.num_codes)[: list(self.num_codes).index(category)]
        start = len(self.numeric) + sum(self.num_codes[column] for column in preceding)
        return range(start, start + self.num_codes[category])

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add an index column per category, such as ``dest_index``, with Spark ML nominal metadata.

        The index is null for unknown codes. Supports streaming DataFrames.
        """
        for category, count in self.num_codes.items():
            index_name = f"{category}_index"
            nominal_attr = {"type": "nominal", "num_vals": max(count, 1)}
            category_codes = self.codes.for_join().filter(col("category") == category)
            index = col("slot") - self.slots(category).start
            lookup_df = category_codes.select(
                col("code").alias(category),
                index.alias(index_name, metadata={"ml_attr": nominal_attr}),
            )
            df = df.drop(index_name).join(lookup_df, category, "left")
        return df

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add an index column and a one-hot vector, such as ``dest_vector``, for each category."""
        encoder = OneHotEncoder(
            inputCols=[f"{category}_index" for category in self.num_codes],
            outputCols=[f"{category}_vector" for category in self.num_codes],
            dropLast=False,
        )
        indexed_df = self.with_indexes(df)
        return encoder.fit(indexed_df).transform(indexed_df)

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the Spark ML ``features`` vector. All codes in ``df`` must be known."""
        input_cols = [
            *self.numeric,
            *(f"{category}_vector" for category in self.num_codes),
        ]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            self.one_hot(df)
        )

    def with_sparse_arrays(self, df: DataFrame) -> DataFrame:
        """Add the non-zero features as the arrays ``feature_slots`` and ``feature_values``."""
        sentinel = -1
        slots = [
            *(
                when(col(name) != 0, i).otherwise(sentinel)
                for i, name in enumerate(self.numeric)
            ),
            *(
                col(f"{column}_index") + self.slots(column).start
                for column in self.num_codes
            ),
        ]
        values = [*self.numeric, *(lit(1.0) for _ in self.num_codes)]
        return self.with_indexes(df).withColumns(
            {
                "feature_slots": array_remove(array(slots), sentinel),
                "feature_values": array_remove(array(values), 0.0),
            }
        )
