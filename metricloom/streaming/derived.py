"""Statistics, rates, alerts and sessions over the snapshot stream. Results are exact regardless of arrival order."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import (
    MILLISECOND,
    MINUTE,
    millis_between,
    ms,
    period_index,
    period_start,
    to_utc_date,
)
from metricloom.functions.values import finite, is_counter, stddev_or_null
from metricloom.metrics import HEAP_LIMIT, HEAP_PRESSURE_THRESHOLD, HEAP_USED
from metricloom.operators.ordered import (
    BLOCK_DURATION,
    Measures,
    keep_first,
    find_run_fragments,
    merge_run_fragments,
)
from metricloom.operators.rates import MAX_STEP, compute_counter_rates
from metricloom.operators.series import get_finite_samples, filter_by_job
from metricloom.operators.snapshots import (
    MESSAGE_ID,
    SNAPSHOT_ID,
    deduplicate_snapshots,
    decode_numeric_snapshots,
    explode_snapshot_values,
    snapshots,
)
from metricloom.session import staged
from metricloom.sources.tables import Table
from metricloom.streaming.job import (
    AppendJob,
    UpsertJob,
    merge_by_latest_batch,
    add_time_partitions,
    read_pruned_timeline,
    build_replacement_rows,
)

SLOT_KEY = ("server_id", "slot")
EPISODE_KEY = ("server_id", "day", "first_ts")


class SlotJob(UpsertJob):
    """Maintains results per server and time slot, recomputing only the slots affected by each batch.

    A slot's results may depend on snapshots up to ``slots_before`` slots earlier and ``slots_after`` slots
    later. A late or replaced snapshot therefore updates exactly the results that depend on it.
    """

    slot_length = MINUTE
    slots_before = 0
    slots_after = 0

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.inputs = self.timeline("inputs", self.merge)
        self.slots = self.table("slots", merge_by_latest_batch(*SLOT_KEY))

    @abstractmethod
    def extract(self, messages: DataFrame) -> DataFrame:
        """Return the message ID, ``snapshot_ts`` and any other columns the job stores per snapshot."""

    @abstractmethod
    def compute(self, inputs: DataFrame) -> DataFrame:
        """Compute results, including ``server_id`` and ``slot``, from the inputs of the surrounding slots."""

    def merge(self, inputs: DataFrame) -> DataFrame:
        return deduplicate_snapshots(inputs)

    def transform(self, stream: DataFrame) -> DataFrame:
        inputs = self.extract(stream).withColumn(
            "slot", period_index("snapshot_ts", self.slot_length)
        )
        return add_time_partitions(inputs, "snapshot_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.update_slots(self.inputs.upsert(self.merge(batch), batch_id), batch_id)

    def update_slots(self, new_inputs: DataFrame, batch_id: int) -> None:
        padding = self.slots_before + self.slots_after
        inputs = read_pruned_timeline(
            self.inputs,
            new_inputs,
            _expand_slots(new_inputs, padding, padding),
            padding * self.slot_length,
        )
        affected_slots = _expand_slots(
            new_inputs, self.slots_after, self.slots_before
        ).distinct()
        results = build_replacement_rows(affected_slots, self.compute(inputs), batch_id)
        self.slots.upsert(
            results.withColumn("day", to_utc_date(self.slot_start())), batch_id
        )

    def slot_start(self) -> Column:
        return period_start(F.col("slot"), self.slot_length)


def _expand_slots(df: DataFrame, before: int, after: int) -> DataFrame:
    slots = F.sequence(F.col("slot") - before, F.col("slot") + after)
    return (
        df.select(*SLOT_KEY)
        .distinct()
        .select("server_id", F.explode(slots).alias("slot"))
    )


def _numbers(inputs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per snapshot and metric that has a finite ``value``."""
    values = explode_snapshot_values(inputs, "server_id", *columns).withColumn(
        "value", finite(F.col("value_text"))
    )
    return values.filter(F.col("value").isNotNull()).drop("value_text")


class WindowStats(SlotJob):
    """Computes each metric's count, min, max and mean over windows of ``minutes`` minutes, sliding by one minute."""

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 5):
        super().__init__(spark, folder)
        self.slots_after = minutes - 1

    def extract(self, messages: DataFrame) -> DataFrame:
        return snapshots(messages).select(*MESSAGE_ID, "snapshot_ts", "fields")

    def compute(self, inputs: DataFrame) -> DataFrame:
        per_minute = _numbers(inputs, "slot").groupBy(*SLOT_KEY, "metric")
        per_minute = per_minute.agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
        )
        windows = per_minute.withColumn(
            "slot", F.explode(F.sequence(F.col("slot") - self.slots_after, "slot"))
        )
        return windows.groupBy(*SLOT_KEY, "metric").agg(
            F.sum("n_values").alias("n_values"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            (F.sum("total") / F.sum("n_values")).alias("mean_value"),
        )

    def result(self) -> DataFrame:
        windows = self.slots.read().filter(F.col("metric").isNotNull())
        return windows.select(
            "server_id",
            "metric",
            self.slot_start().alias("window_start"),
            "n_values",
            "min_value",
            "max_value",
            "mean_value",
        )


class CounterRates(SlotJob):
    """Computes each counter's increase and rate per minute, handling batch boundaries and counter resets."""

    slots_before = MAX_STEP // MINUTE

    def extract(self, messages: DataFrame) -> DataFrame:
        counters = F.map_filter("fields", lambda metric, _: is_counter(metric))
        return snapshots(messages).select(
            *MESSAGE_ID, "snapshot_ts", counters.alias("fields")
        )

    def compute(self, inputs: DataFrame) -> DataFrame:
        rates = compute_counter_rates(
            _numbers(inputs, F.col("snapshot_ts").alias("ts")),
            ["server_id", "metric"],
            MINUTE,
        )
        slot = period_index("window_start", MINUTE).alias("slot")
        return rates.select(
            "server_id", slot, "metric", "increase", "rate_per_s", "n_resets"
        )

    def result(self) -> DataFrame:
        rates = self.slots.read().filter(F.col("metric").isNotNull())
        return rates.select(
            "server_id",
            "metric",
            self.slot_start().alias("minute_start"),
            "increase",
            "rate_per_s",
            "n_resets",
        )


class EpisodeJob(SlotJob):
    """Maintains a table of episodes: runs of consecutive snapshots with unbounded duration.

    Each slot stores one hour's run fragments. A batch recomputes the hours it affects, then merges and
    rewrites only the episodes that overlap them. The table is partitioned by episode end date, so episodes
    that ended before the batch's dates are skipped by partition pruning.
    """

    slot_length = BLOCK_DURATION
    max_gap: timedelta

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.episodes = self.table("episodes", merge_by_latest_batch(*EPISODE_KEY))

    @abstractmethod
    def points(self, inputs: DataFrame) -> DataFrame:
        """Return ``server_id``, ``ts``, the measures and ``is_on``, which flags points that belong to an episode."""

    @abstractmethod
    def measures(self) -> Measures:
        """Return the aggregate function for each measure."""

    @abstractmethod
    def describe(self, runs: DataFrame) -> DataFrame:
        """Build the job's result from the stored episodes."""

    def compute(self, inputs: DataFrame) -> DataFrame:
        fragments = find_run_fragments(
            self.points(inputs), ["server_id"], "is_on", self.measures(), self.max_gap
        )
        return fragments.withColumnRenamed("block", "slot")

    def update_slots(self, new_inputs: DataFrame, batch_id: int) -> None:
        super().update_slots(new_inputs, batch_id)
        overlaps_zone = (F.col("last_ts") >= F.col("zone_start")) & (
            F.col("first_ts") <= F.col("zone_end")
        )
        with staged(
            self._zones_with_episodes(self._zones(new_inputs), overlaps_zone), "zones"
        ) as zones:
            zone_bounds = zones.select(
                F.col("server_id").alias("owner"), "zone_start", "zone_end"
            )
            runs = self._stitched(zones).join(
                zone_bounds,
                (F.col("server_id") == F.col("owner")) & overlaps_zone,
                "left_semi",
            )
            runs = runs.filter("is_on").withColumn("day", to_utc_date("last_ts"))
            runs = runs.select(*EPISODE_KEY, "last_ts", *self.measures())
            tombstones = zones.select("server_id", F.inline("stored"))
            # A recomputed episode takes precedence over a tombstone with the same key.
            changes = keep_first(
                runs.unionByName(tombstones, True),
                EPISODE_KEY,
                F.desc_nulls_last("last_ts"),
            )
            self.episodes.upsert(
                changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
            )

    def result(self) -> DataFrame:
        return self.describe(self.episodes.read().filter(F.col("last_ts").isNotNull()))

    def _zones(self, new_inputs: DataFrame) -> DataFrame:
        """Return the time ranges (zones) to recompute, one per server and run of consecutive affected hours.

        Separate ranges avoid reprocessing the time between a late point and a new one. Any episode that the
        batch starts, ends, merges or splits has a point in the affected hours or within ``max_gap`` of them.
        """
        affected_slots = new_inputs.groupBy("server_id").agg(
            F.sort_array(F.collect_set("slot")).alias("slots")
        )
        start_slots = F.array_except(
            "slots", F.transform("slots", lambda slot: slot + 1)
        ).alias("first")
        end_slots = F.array_except(
            "slots", F.transform("slots", lambda slot: slot - 1)
        ).alias("last")
        return affected_slots.select(
            "server_id", F.inline(F.arrays_zip(start_slots, end_slots))
        ).select(
            "server_id",
            (period_start(F.col("first"), BLOCK_DURATION) - self.max_gap).alias(
                "zone_start"
            ),
            (period_start(F.col("last") + 1, BLOCK_DURATION) + self.max_gap).alias(
                "zone_end"
            ),
        )

    def _zones_with_episodes(
        self, zones: DataFrame, overlaps_zone: Column
    ) -> DataFrame:
        """Add the keys of overlapping episodes (``stored``) and the range covering them and the zone (``low``, ``high``)."""
        stored_episodes = zones.limit(0).select(
            "server_id",
            *(F.col("zone_end").alias(name) for name in ("first_ts", "last_ts")),
        )
        if self.episodes.exists() and (
            first_day := zones.agg(F.min(to_utc_date("zone_start"))).first()[0]
        ):
            stored_episodes = self.episodes.read(
                [day for day in self.episodes.days() if day >= first_day]
            )
        episode_key = F.struct(to_utc_date("last_ts").alias("day"), "first_ts")
        stored_episodes = stored_episodes.select(
            F.col("server_id").alias("owner"), "first_ts", "last_ts"
        )
        joined = zones.join(
            stored_episodes,
            (F.col("server_id") == F.col("owner")) & overlaps_zone,
            "left",
        )
        return joined.groupBy(*zones.columns).agg(
            F.collect_list(F.when(F.col("owner").isNotNull(), episode_key)).alias(
                "stored"
            ),
            F.least("zone_start", F.min("first_ts")).alias("low"),
            F.greatest("zone_end", F.max("last_ts")).alias("high"),
        )

    def _stitched(self, zones: DataFrame) -> DataFrame:
        """Merge each server's hourly fragments from ``low`` to ``high`` into runs."""
        covered_days = zones.select(
            F.explode(F.sequence(to_utc_date("low"), to_utc_date("high")))
        ).distinct()
        days = sorted(
            set(self.slots.days()) & {day for (day,) in covered_days.collect()}
        )
        time_ranges = zones.select(F.col("server_id").alias("owner"), "low", "high")
        in_range = F.col("slot").between(
            period_index("low", BLOCK_DURATION), period_index("high", BLOCK_DURATION)
        )
        join_condition = (F.col("server_id") == F.col("owner")) & in_range
        fragments = self.slots.read(
            days, lambda df: df.join(time_ranges, join_condition, "left_semi")
        )
        fragments = fragments.filter(F.col("first_ts").isNotNull()).withColumnRenamed(
            "slot", "block"
        )
        return merge_run_fragments(
            fragments, ["server_id"], "is_on", self.measures(), self.max_gap
        )


class HeapAlerts(EpisodeJob):
    """Emits an alert for each episode where the heap usage ratio stays above ``threshold`` for at least ``hold``."""

    max_gap = MINUTE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = HEAP_PRESSURE_THRESHOLD,
        hold: timedelta = MINUTE,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.hold = hold

    def extract(self, messages: DataFrame) -> DataFrame:
        ratio = F.when(F.col(HEAP_LIMIT) > 0, F.col(HEAP_USED) / F.col(HEAP_LIMIT))
        readings = decode_numeric_snapshots(messages, [HEAP_USED, HEAP_LIMIT])
        return readings.select(*MESSAGE_ID, "snapshot_ts", ratio.alias("ratio"))

    def points(self, inputs: DataFrame) -> DataFrame:
        exceeds_threshold = F.col("ratio") > self.threshold
        return inputs.filter(F.col("ratio").isNotNull()).select(
            "server_id",
            F.col("snapshot_ts").alias("ts"),
            exceeds_threshold.alias("is_on"),
            F.col("ratio").alias("peak_ratio"),
            F.when(exceeds_threshold, F.array("snapshot_ts")).alias("early_times"),
        )

    def measures(self) -> Measures:
        # An alert fires within hold + max_gap of a run's start, so only the early timestamps are needed.
        is_early = millis_between("run_start", "first_ts") <= ms(
            self.hold + self.max_gap
        )
        return {
            "peak_ratio": F.max,
            "early_times": lambda name: F.flatten(
                F.collect_list(F.when(is_early, F.col(name)))
            ),
        }

    def describe(self, runs: DataFrame) -> DataFrame:
        fired_at = F.array_min(
            F.filter(
                "early_times",
                lambda ts: millis_between("first_ts", ts) >= ms(self.hold),
            )
        )
        return runs.filter(
            millis_between("first_ts", "last_ts") >= ms(self.hold)
        ).select(
            "server_id",
            F.col("first_ts").alias("started_at"),
            fired_at.alias("fired_at"),
            F.col("last_ts").alias("last_at"),
            "peak_ratio",
        )


class PublisherSessions(EpisodeJob):
    """Sessionizes each publisher's snapshots. An inactivity gap of ``timeout`` or longer ends a session."""

    def __init__(self, spark: SparkSession, folder: str, timeout: timedelta = MINUTE):
        super().__init__(spark, folder)
        self.max_gap = timeout - MILLISECOND

    def extract(self, messages: DataFrame) -> DataFrame:
        return decode_numeric_snapshots(messages).select(
            *MESSAGE_ID, "snapshot_ts", F.lit(1).alias("n_messages")
        )

    def merge(self, inputs: DataFrame) -> DataFrame:
        return inputs.groupBy(*SNAPSHOT_ID, "slot", "hour", "day").agg(
            F.sum("n_messages").alias("n_messages")
        )

    def points(self, inputs: DataFrame) -> DataFrame:
        return inputs.withColumns(
            {"ts": F.col("snapshot_ts"), "is_on": F.lit(True), "n_times": F.lit(1)}
        )

    def measures(self) -> Measures:
        return {"n_times": F.sum, "n_messages": F.sum}

    def describe(self, runs: DataFrame) -> DataFrame:
        return runs.select(
            "server_id",
            F.col("first_ts").alias("session_start"),
            F.col("last_ts").alias("session_end"),
            "n_times",
            "n_messages",
        )


class BaselineDeviations(AppendJob):
    """Detects gauge values more than ``max_z`` standard deviations from their historical mean.

    The default threshold flags about 0.1% of normally distributed values.
    """

    def __init__(self, spark: SparkSession, folder: str, max_z: float = 3.29):
        super().__init__(spark, folder)
        self.max_z = max_z
        self.baselines = Table(spark, f"{self.folder}/baselines")

    def learn(
        self, samples: DataFrame, series: DataFrame, job: str, min_values: int = 30
    ) -> BaselineDeviations:
        """Precompute the mean and standard deviation per server and gauge, so batches need not scan the history."""
        gauges = filter_by_job(series, job).filter(~is_counter(F.col("metric")))
        baselines = (
            get_finite_samples(samples, gauges, "server_id", "metric")
            .groupBy("server_id", "metric")
            .agg(
                F.count("*").alias("n_values"),
                F.avg("value").alias("mean"),
                stddev_or_null("value").alias("spread"),
            )
        )
        self.baselines.replace(
            baselines.filter(
                (F.col("n_values") >= min_values) & F.col("spread").isNotNull()
            )
        )
        return self

    def transform(self, stream: DataFrame) -> DataFrame:
        values = explode_snapshot_values(snapshots(stream), *MESSAGE_ID, "snapshot_ts")
        with_baselines = values.join(self.baselines.read(), ["server_id", "metric"])
        with_baselines = with_baselines.withColumn(
            "value_num", finite(F.col("value_text"))
        )
        scored = with_baselines.withColumn(
            "z_score", F.try_divide(F.col("value_num") - F.col("mean"), F.col("spread"))
        )
        outliers = scored.filter(F.abs("z_score") > self.max_z)
        return outliers.select(
            *MESSAGE_ID, "metric", "snapshot_ts", "value_num", "z_score"
        )
