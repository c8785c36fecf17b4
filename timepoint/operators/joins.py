"""Skew-tolerant joins."""

from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from timepoint.storage.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    is_local_mode,
    scratch_directory,
)

BROADCAST_LIMIT_SETTING = "spark.timepoint.broadcastLimitBytes"

# The default broadcast limit is this fraction of the smallest heap, capped at the size below.
# The driver builds a hash table twice the size of the data, and a job may hold several at once.
_BROADCAST_HEAP_FRACTION = 1 / 20
_MAX_BROADCAST_BYTES = 64 * 1024**2

# A streaming query rebuilds its broadcast for every micro-batch.
_MAX_STREAM_BROADCAST_BYTES = 16 * 1024**2

# Above this size, a sparse join broadcasts only a Bloom filter of the keys, sized in 64-bit words.
_LARGEST_SPARSE_BROADCAST = 16 * 1024**2
_SCREEN_WORDS = 2**19

# Additional shuffle volume per core that is considered negligible.
_SPARE_BYTES_PER_CORE = 1024**2


class Lookup:
    """The smaller side of a join, checkpointed with an estimate of its size.

    A lookup within the broadcast limit is broadcast, which avoids shuffling the large side. Above
    the limit, both sides are shuffled on the join keys plus a salt, which spreads a hot key over
    several tasks. For a streaming query, the lookup is shuffled and checkpointed once at startup,
    and only the keys that are hot in the input backlog are replicated.

    Pass ``size``, in bytes, if ``rows`` is already materialized and its size is known.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], size: int | None = None):
        if size is None:
            rows, metrics = checkpoint_with_metrics(
                rows, size=F.sum(_estimate_row_bytes(rows.schema))
            )
            size = metrics["size"] or 0
        self.rows = rows
        self.keys = list(keys)
        self.size = size
        self.is_broadcast = size <= _get_broadcast_limit(rows.sparkSession)

    @classmethod
    def per_part(
        cls,
        rows: DataFrame,
        part_column: str,
        keys: Mapping[str, Sequence[str]],
        value: str,
    ) -> list["Lookup"]:
        """Split ``rows`` by ``part_column`` into lookups of ``value``, each with its own join keys."""
        size = _estimate_row_bytes(rows.schema)
        sizes = {part: F.sum(F.when(F.col(part_column) == part, size)) for part in keys}
        rows, metrics = checkpoint_with_metrics(rows, **sizes)
        return [
            cls(
                rows.filter(F.col(part_column) == part).select(*join_keys, value),
                join_keys,
                metrics[part] or 0,
            )
            for part, join_keys in keys.items()
        ]

    def join(
        self, facts: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Equi-join ``facts`` (the left side) to the lookup, with an optional extra condition."""
        if self.is_broadcast and not (
            facts.isStreaming and self.size > _MAX_STREAM_BROADCAST_BYTES
        ):
            return _join(facts, F.broadcast(self.rows), self.keys, how, where)
        return self._join_shuffled(facts, how, where)

    def join_sparse(
        self, facts: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Like :meth:`join`, but optimised for the case where most fact rows have no match.

        Batch inner and semi joins drop unmatched rows, so a large lookup need not be broadcast to
        avoid shuffling them. A bounded-size Bloom filter prunes them, and only the rest are shuffled.
        """
        drops_unmatched = how in ("inner", "left_semi")
        if (
            facts.isStreaming
            or not drops_unmatched
            or self.size <= _LARGEST_SPARSE_BROADCAST
        ):
            return self.join(facts, how, where)
        return self._join_shuffled(self._screen(facts), how, where)

    def _screen(self, facts: DataFrame) -> DataFrame:
        """Prefilter ``facts`` with a Bloom filter (two bits per key). False positives may remain."""
        key_hash = self._key_hash()
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (48, 54)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        word_idx = F.pmod(key_hash, _SCREEN_WORDS).alias("screen_word")
        mask = first_bit.bitwiseOR(second_bit)
        filter_words = self.rows.groupBy(word_idx).agg(
            F.bit_or(mask).alias("screen_bits")
        )
        bloom_filter = Lookup(filter_words, ["screen_word"])
        if not bloom_filter.is_broadcast:
            return facts
        might_contain = F.col("screen_bits").bitwiseAND(mask) == mask
        return bloom_filter.join(
            facts.select("*", word_idx), "left_semi", might_contain
        ).drop("screen_word")

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(k).try_cast(self.rows.schema[k].dataType) for k in self.keys)
        )

    def _join_shuffled(
        self, facts: DataFrame, how: str, where: Column | None
    ) -> DataFrame:
        num_salts = (
            self._salts_by_key(facts)
            if facts.isStreaming
            else _salt_count(facts, self.size)
        )
        # Derive the salt from the row's contents so that a retried task assigns the same partition.
        hashable_columns = (name for name, dtype in facts.dtypes if "map<" not in dtype)
        salted = facts.withColumn("salt", F.pmod(F.hash(*hashable_columns), num_salts))
        replicated = self.rows.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*self.keys, "salt"]
        if facts.isStreaming:
            replicated = _ready_to_merge(replicated, keys)
        return _join(salted, replicated.hint("merge"), keys, how, where).drop("salt")

    def _salts_by_key(self, stream: DataFrame) -> Column:
        """Return the salt count per key: 1, or for a hot key the number of tasks it would fill.

        Stateful streaming queries don't support adaptive execution, so skew is estimated by sampling
        the first rows of each partition of the input backlog. Hot keys can't outnumber the tasks.
        """
        spark, key_counts = stream.sparkSession, {}
        num_tasks = _get_shuffle_partitions(spark)
        key_hash = self._key_hash()

        def count_keys(batch_df: DataFrame, _: int) -> None:
            sample = batch_df.mapInArrow(
                lambda batches: islice(batches, 1), batch_df.schema
            )
            key_counts.update(
                sample.rollup("key")
                .count()
                .orderBy(F.desc("count"))
                .take(num_tasks + 1)
            )

        with scratch_directory(spark) as temp_dir:
            writer = stream.select(key_hash.alias("key")).writeStream.foreachBatch(
                count_keys
            )
            writer.trigger(once=True).start(
                checkpointLocation=temp_dir
            ).awaitTermination()
        total = key_counts.pop(None, 0)
        hot_key_salts = {
            key: n * num_tasks // total
            for key, n in key_counts.items()
            if n * num_tasks >= 2 * total
        }
        salt_counts = F.map_from_arrays(
            F.lit(list(hot_key_salts)), F.lit(list(hot_key_salts.values()))
        )
        return F.coalesce(
            F.try_element_at(salt_counts.cast("map<bigint, int>"), key_hash), F.lit(1)
        )


def full_outer_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, computed as a left join plus the small side's unmatched rows.

    Spark's native full outer join can neither broadcast a side nor split a hot key, including the
    null key. Both joins used here can.
    """
    large_df = checkpoint(large_df)
    lookup = Lookup(small_df, keys)
    unmatched = lookup.rows.join(
        large_df.select(*keys).distinct().hint("merge"), [*keys], "left_anti"
    )
    return lookup.join(large_df, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _join(
    facts: DataFrame, side: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    key_aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(side.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _ready_to_merge(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Checkpoint rows partitioned and sorted by join key, so micro-batches only have to read them."""
    spark = rows.sparkSession
    # A checkpoint created with adaptive execution (AQE) loses its partitioning and ordering metadata.
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    with scratch_directory(spark) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        staged_df = non_aqe_session.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
        sorted_df = staged_df.repartition(
            _get_shuffle_partitions(spark), *keys
        ).sortWithinPartitions(keys)
        return checkpoint(sorted_df)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def _salt_count(facts: DataFrame, lookup_bytes: int) -> Column:
    """Return the salt count for a batch join: the number of lookup replicas that are cheap to shuffle.

    Adaptive execution splits hot keys further as needed, provided that no downstream operator
    relies on the join's partitioning. Using at least two salts guarantees this.
    """
    spark = facts.sparkSession
    budget_bytes = spark.sparkContext.defaultParallelism * _SPARE_BYTES_PER_CORE
    return F.lit(
        max(
            2, min(budget_bytes // max(lookup_bytes, 1), _get_shuffle_partitions(spark))
        )
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or -1 if the session disables automatic broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    if configured := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(configured)
    heap_settings = ["spark.driver.memory"]
    if not is_local_mode(spark):
        heap_settings.append("spark.executor.memory")
    parse_mib = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb
    min_heap_bytes = (
        min(parse_mib(spark.conf.get(setting, "1g")) for setting in heap_settings)
        * 1024**2
    )
    return min(int(min_heap_bytes * _BROADCAST_HEAP_FRACTION), _MAX_BROADCAST_BYTES)


def _estimate_row_bytes(schema: StructType) -> Column:
    return F.expr(
        " + ".join(
            _value_size_sql(f"`{field.name}`", field.dataType) for field in schema
        )
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build SQL that estimates a value's size in Spark's row format. May slightly overestimate."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _value_size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(kind, ArrayType):
        element_size = _value_size_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 24, (total, item) -> total + {element_size}), 8)"
    return "8"
