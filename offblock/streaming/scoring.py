"""Streaming inference with a trained delay model: scenario scoring and accuracy monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, isnull, month, year
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions import clock
from offblock.models import evaluation
from offblock.models.features import labeled_examples
from offblock.models.linear import LinearModel
from offblock.models.scenarios import predict_scenarios
from offblock.operators.cleaning import filter_by_origin
from offblock.schemas import to_ddl
from offblock.stores.batches import UpsertTable
from offblock.streaming.departures import deduplicate_reports
from offblock.streaming.job import StreamJob, write_batches

_ANSWER_FIELDS = {
    "scenario_id": "bigint",
    "answer_status": "string",
    "distance": "bigint",
    "probability": "double",
    "prediction": "int",
}
_DAILY_COUNTS_SCHEMA = (
    "report_date date, num_unseen bigint, tp bigint, tn bigint, fp bigint, fn bigint"
)


def build_report_examples(reports: DataFrame, airport: str) -> DataFrame:
    """Build labeled examples with all features from an airport's complete, deduplicated reports."""
    time_columns = ("departed_at", "dep_delay", "crs_dep_time")
    valid_reports = deduplicate_reports(
        filter_by_origin(reports, airport), *time_columns, "dest", "distance"
    )
    scheduled_date = clock.scheduled_local_date(*map(col, time_columns))
    flight_date = col("flight_date")
    return labeled_examples(
        valid_reports.withColumn("flight_date", scheduled_date).withColumns(
            {
                "flight_year": year(flight_date),
                "flight_month": month(flight_date),
                "day_of_month": dayofmonth(flight_date),
                "day_of_week": clock.iso_weekday(flight_date),
            }
        )
    )


class ScenarioScoringJob(StreamJob):
    """Stateless job that writes a prediction or rejection status for each what-if scenario."""

    def __init__(
        self, spark: SparkSession, folder: str, model: LinearModel, distances: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._distances = distances

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        predictions = predict_scenarios(stream, self._model, self._distances)
        return {
            "answers": self._append_to("answers", predictions.select(*_ANSWER_FIELDS))
        }

    def result(self) -> DataFrame:
        return self._appended("answers", to_ddl(_ANSWER_FIELDS))


class ModelAccuracyJob(StreamJob):
    """Tracks a model's confusion matrix and accuracy at one airport, per UTC departure date."""

    def __init__(
        self, spark: SparkSession, folder: str, model: LinearModel, airport: str
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._airport = airport
        self._days = UpsertTable(
            spark, f"{self.folder}/days", _DAILY_COUNTS_SCHEMA, key=["report_date"]
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        daily_counts = (
            self._model.predict(build_report_examples(stream, self._airport))
            .groupBy(clock.utc_date(col("departed_at")).alias("report_date"))
            .agg(
                evaluation.count_flights(isnull("prediction")).alias("num_unseen"),
                *evaluation.confusion_counts(),
            )
        )
        return {"days": write_batches(daily_counts, "update", self._days)}

    def result(self) -> DataFrame:
        return evaluation.with_accuracy(self._days.read())
