"""Daily opened and closed pull-request counts per Git org, kept right from the hook stream.

A pull request counts on the day of its first open and on that of its last
close. Both may move: a hook comes late, or somebody closes a reopened pull
request again. So the stream remembers both times per pull request and sends
corrections, one less on the old day and one more on the new one. The sum of all
corrections is the current count. It equals the batch count over the same hooks
in whatever order and portions they came, so no hook is ever too late.

The state holds one short row per pull request, spread over the executors in
RocksDB. Each micro-batch writes its corrections to a folder of its own, which a
repeated batch overwrites.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from forgepulse.plans import hooks, pulls
from forgepulse.sources.store import path_exists
from forgepulse.sources.tables import RawTables
from forgepulse.streaming.hook_stream import read_hook_stream, stream_root

PULL_REQUEST = ["git_org", "repo", "pr_number"]
CORRECTIONS = "git_org string, day int, state string, step int"
COUNTS = "git_org string, day date, state string, ctr bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DAY = 86_400_000_000


class OpenAndClose(StatefulProcessor):
    """The first open of one pull request and the first receipt of each of its close messages, in microseconds.

    A redelivered close has the same body and counts at its first receipt, so
    the last close can only be told from the receipts of all bodies.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.times = handle.getValueState("times", "opened bigint, closes map<string,bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        opened, closes = self.times.get() if self.times.exists() else (None, {})
        before = opened, max(closes.values(), default=None)
        closes = dict(closes)
        for row in rows:
            if row.action == "opened":
                opened = row.micros if opened is None else min(opened, row.micros)
            else:
                closes[row.message_sha] = min(row.micros, closes.get(row.message_sha, row.micros))
        self.times.update((opened, closes))
        after = opened, max(closes.values(), default=None)
        for state, old, new in zip(("open", "closed"), before, after, strict=True):
            old, new = (None if time is None else time // _DAY for time in (old, new))
            if old != new:
                for day, step in ((old, -1), (new, 1)):
                    if day is not None:
                        yield Row(git_org=key[0], day=day, state=state, step=step)

    def close(self) -> None:
        pass


def opens_and_closes(raw_hooks: DataFrame) -> DataFrame:
    """Countable opens and closes of webhooks with the ``micros`` at which they happened."""
    parsed = hooks.parse_hooks(raw_hooks).withColumn("message_sha", F.sha2("message", 256))
    rows = hooks.shred_pr(parsed, carry=("message_sha",)).filter(
        pulls.admitted("login", "state") & F.col("action").isin("opened", "closed"))
    happened = F.when(F.col("action") == "opened", F.col("created_at")).otherwise(F.col("received_at"))
    return rows.select(*PULL_REQUEST, "action", "message_sha", F.unix_micros(happened).alias("micros")).dropna(
        subset=[*PULL_REQUEST, "micros"])


def run_daily_activity(spark: SparkSession, tables_dir: str, root: str, files_per_trigger: int | None = None) -> None:
    """Process every webhook that has landed, write the corrections under ``root``, then stop."""
    source = read_hook_stream(spark, RawTables(spark, tables_dir).path("raw_hooks"), files_per_trigger)
    corrections = opens_and_closes(source).groupBy(*PULL_REQUEST).transformWithState(
        OpenAndClose(), CORRECTIONS, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("git_org", F.date_from_unix_date("day").alias("day"), "state").agg(
            F.sum("step").alias("ctr"))
        sums.write.mode("overwrite").parquet(f"{root}/corrections/batch={batch_id}")

    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (corrections.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, provider)


def stream_daily_activity(spark: SparkSession, tables_dir: str, root: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Current counts per Git org, day and state after all webhooks that have landed.

    ``root`` holds the checkpoint and the corrections; a rerun carries on from there.
    """
    root = root or f"{stream_root(spark, tables_dir)}/daily_counts"
    run_daily_activity(spark, tables_dir, root, files_per_trigger)
    if not path_exists(spark, f"{root}/corrections"):
        return spark.createDataFrame([], COUNTS)
    steps = spark.read.schema(COUNTS).parquet(f"{root}/corrections")
    return steps.groupBy("git_org", "day", "state").agg(F.sum("ctr").alias("ctr")).filter("ctr > 0")
