"""Online retraining of one airport's delay model from the departure feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions.clock import utc_date
from offblock.models.evaluation import tag_outcome
from offblock.models.features import YEARLESS_FEATURES, labeled_examples
from offblock.models.linear import LinearModel
from offblock.models.online import POSTERIOR_SCHEMA, Belief, predict_then_update
from offblock.models.training import TrainingSet
from offblock.operators.cleaning import filter_by_origin
from offblock.schemas import to_ddl
from offblock.stores.batches import BatchTable
from offblock.streaming.job import StreamJob, foreach_new_batch
from offblock.streaming.scoring import build_report_examples
from offblock.workspace import scratch

_PREDICTION_FIELDS = {
    "report_id": "bigint",
    "received_date": "date",
    "dest": "string",
    "label": "int",
    "probability": "double",
    "prediction": "int",
    "outcome": "string",
}


class ModelRetrainingJob(StreamJob):
    """Scores each report before training on it, so the stored predictions have no label leakage.

    Model version 0 is fitted on the ``archive`` of complete flights, each weighted by
    ``archive_weight`` relative to a report. Micro-batch n reads version n and writes version n + 1
    before its predictions, so a replayed batch is neither trained on twice nor scored by a model
    trained on it. The model is updated once per received date, so replaying a feed reproduces the
    live predictions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        airport: str,
        half_life_days: float = 90.0,
        archive_weight: float = 0.2,
    ) -> None:
        super().__init__(spark, folder)
        self._archive = filter_by_origin(archive, airport)
        self._airport = airport
        self._half_life_days = half_life_days
        self._archive_trust = archive_weight
        self._versions = BatchTable(spark, f"{self.folder}/model", POSTERIOR_SCHEMA)
        self._predictions = BatchTable(
            spark, f"{self.folder}/predictions", to_ddl(_PREDICTION_FIELDS)
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self._fit_first_version()
        examples = (
            build_report_examples(stream, self._airport)
            .withColumn("received_date", utc_date(col("received_at")))
            .withColumn("day", unix_date("received_date"))
        )
        return {
            "predictions": foreach_new_batch(
                examples, "append", self._predictions, self._learn
            )
        }

    def result(self) -> DataFrame:
        """Return each report's label and the prediction made before training on it."""
        return self._predictions.read().drop("batch")

    def current_model(self) -> LinearModel:
        """Return the latest stored model version."""
        self._fit_first_version()
        return Belief.from_table(self._versions.latest(), YEARLESS_FEATURES).as_model()

    def _fit_first_version(self) -> None:
        if not self._versions.batches():
            training_set = TrainingSet.of(
                labeled_examples(self._archive), numeric=YEARLESS_FEATURES
            )
            self._versions.append(
                Belief.fit(training_set, self._archive_trust).table(), 0
            )

    def _learn(self, examples: DataFrame, batch_id: int) -> None:
        prior = Belief.from_table(
            self._versions.read([batch_id]).drop("batch"), YEARLESS_FEATURES
        )
        with scratch(self.spark) as materialize:
            scored, posterior = predict_then_update(
                prior, examples, self._half_life_days, materialize
            )
            if not self._versions.has(batch_id + 1):
                self._versions.append(posterior.table(), batch_id + 1)
            self._predictions.append(
                tag_outcome(scored).select(*_PREDICTION_FIELDS), batch_id
            )
