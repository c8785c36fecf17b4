"""A deduplicated store with one row per observation, keeping the minimum reported delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.operators.matching import STOP_CALL_KEYS, min_delay_by_key
from timepoint.sources.delays import decode_delays, with_observed_at
from timepoint.storage.live import UpsertTable
from timepoint.storage.tables import BatchLog
from timepoint.storage.workspace import checkpoint

OBSERVATION_KEYS = ("store_name", *STOP_CALL_KEYS, "observed_at")

_OBSERVATIONS_SCHEMA = (
    "store_name string, vehicle_id string, stop_name string, stop_id string, line bigint, "
    "observed_at timestamp, delay bigint"
)


class ObservationStore:
    """A keyed ``observations`` table, plus ``rejects`` for documents with a null key or delay."""

    def __init__(self, spark: SparkSession, path: str):
        self.observations = UpsertTable(
            spark, f"{path}/observations", _OBSERVATIONS_SCHEMA, OBSERVATION_KEYS
        )
        self.rejects = BatchLog(spark, f"{path}/rejects", schemas.DELAY_DOCS)

    def merge(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Upsert documents; return every observation with its delay and this merge's ``outcome``.

        Only new observations and lower delays are written. Retrying a batch is idempotent, whether
        the previous attempt completed or was interrupted.
        """
        docs = with_observed_at(docs)
        stored = self.observations.read()
        required_columns = [*OBSERVATION_KEYS, "delay"]
        self.rejects.append(
            docs.filter(F.greatest(*map(F.isnull, required_columns))), batch_id
        )

        incoming = min_delay_by_key(
            docs.dropna(subset=required_columns), *OBSERVATION_KEYS
        )
        stored_delays = stored.withColumnRenamed("delay", "stored_delay")
        outcome = F.when(F.col("stored_delay").isNull(), "inserted").when(
            F.col("delay") < F.col("stored_delay"), "updated"
        )
        joined = incoming.join(stored_delays, list(OBSERVATION_KEYS), "left")
        changes = checkpoint(
            joined.select(*required_columns, outcome.alias("outcome")).dropna()
        )
        self.observations.upsert(changes, batch_id)

        unchanged = stored.join(changes, list(OBSERVATION_KEYS), "left_anti")
        return changes.unionByName(unchanged.withColumn("outcome", F.lit("unchanged")))

    def merge_messages(self, messages: DataFrame, batch_id: str) -> DataFrame:
        """Decode and :meth:`merge` messages from the two delay topics, rejecting malformed ones."""
        return self.merge(
            decode_delays(messages).filter(F.col("store_name").isNotNull()), batch_id
        )
