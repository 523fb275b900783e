"""Payment messages: parsing, filtering, windowed counts and quarantine.

A message value is UTF-8 text ``patient_number,treatment_cost,status,event_time``.
Parsing never fails: unreadable fields become NULL, so one bad message cannot
stop a stream.  The same parser serves the streaming jobs and the batch
quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions.dates import strict_timestamp, trim_space
from medlake.operators.maintenance import latest_per_key
from medlake.operators.skew import hot_keys, salted_join
from medlake.schemas import MESSAGE_FIELDS
from medlake.session import new_run_dir
from medlake.sources.tables import read_table
from medlake.tables import Warehouse, stored

WATERMARK = "10 minutes"
# A plain decimal number, optionally signed, with an optional exponent and
# surrounding spaces.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
WINDOW = "10 minutes"


def value_text(value: Column) -> Column:
    """The message value as text; invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages with ``value_text``, ``n_fields`` and the four typed fields."""
    text = value_text(F.col(value_col))
    fields = F.split(text, ",", -1)

    def field(i):
        return F.get(F.col("_f"), i)

    pid = field(0)
    return (messages.withColumn("value_text", text).withColumn("_f", fields)
            .withColumn("n_fields", F.when(F.col("value_text").isNotNull(), F.size("_f")))
            .withColumn("patient_id", F.when(pid.rlike(r"^[+-]?[0-9]+$"), pid.try_cast("bigint")))
            .withColumn("treatment_cost", F.when(field(1).rlike(NUMBER), field(1).try_cast("double")))
            .withColumn("treatment_status", field(2))
            .withColumn("event_time", strict_timestamp(field(3)))
            .drop("_f"))


def unprocessed(parsed: DataFrame, status: str = "Unprocessed", delay: str = WATERMARK) -> DataFrame:
    """Messages whose status is exactly ``status``, with an event-time
    watermark.  Without a stateful step after it the watermark drops nothing."""
    return (parsed.where(F.col("treatment_status") == status)
            .select(*MESSAGE_FIELDS)
            .withWatermark("event_time", delay))


def read_message_stream(spark: SparkSession, source: str, path_or_servers: str,
                        topic: str | None = None, schema=None, max_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages: from Kafka (``source='kafka'``, from the latest
    offsets) or from a folder of Parquet files with the same columns.

    A micro-batch takes all that has arrived, unless ``max_per_trigger`` sets
    how much it takes at most: files for the file source, offsets for Kafka."""
    kafka = source == "kafka"
    reader = spark.readStream
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger" if kafka else "maxFilesPerTrigger", str(max_per_trigger))
    if kafka:
        return (reader.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
                .option("subscribe", topic).option("startingOffsets", "latest").load())
    return reader.schema(schema).parquet(path_or_servers)


def file_glob(path: str) -> str:
    """A glob matching exactly one file path.  A file stream source watches a
    folder or a glob; this lets a table kept as a single file be streamed."""
    return f"{path[:-1]}[{path[-1]}]"


def _message_source(spark, data_dir):
    path = f"{data_dir.rstrip('/')}/transaction_messages.parquet"
    schema = spark.read.parquet(path).schema
    return read_message_stream(spark, "parquet", file_glob(path), schema=schema)


def stream_to_parquet(stream: DataFrame, path: str, checkpoint: str, every: str | None = None):
    """Append a stream to a Parquet folder, resuming from ``checkpoint``.

    With ``every`` (such as ``"10 seconds"``) the query keeps running at that
    interval and is returned while it runs, as a live Kafka topic needs;
    otherwise it ends once the available input is processed."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint).trigger(**trigger).start())
    if not every:
        q.awaitTermination()
    return q


def stream_unprocessed_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the messages, keep unprocessed ones and append them to Parquet;
    returns the folder's content."""
    out = out_dir or new_run_dir(spark, "unprocessed_stream")
    stream = unprocessed(parse_messages(_message_source(spark, data_dir)))
    stream_to_parquet(stream, f"{out}/unprocessed", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/unprocessed").select(*MESSAGE_FIELDS)


def count_unprocessed(stream: DataFrame, window: str = WINDOW) -> DataFrame:
    """Unprocessed messages per tumbling event-time window; each window is
    emitted once, after the watermark passes its end."""
    return (stream.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", window))
            .agg(F.count(F.lit(1)).alias("unprocessed_count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "unprocessed_count"))


def count_unprocessed_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ten-minute counts of unprocessed messages to Parquet; returns
    the windows emitted so far."""
    out = out_dir or new_run_dir(spark, "unprocessed_windows")
    counts = count_unprocessed(unprocessed(parse_messages(_message_source(spark, data_dir))))
    stream_to_parquet(counts, f"{out}/windows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/windows")


def quarantine_reason() -> Column:
    """Why a parsed message is bad, or null when it is good."""
    expr = (F.when(F.col("value_text").isNull() | (F.col("value_text") == ""), F.lit("empty"))
            .when(F.col("n_fields") < 4, F.lit("fields")))
    for name in MESSAGE_FIELDS:
        expr = expr.when(F.col(name).isNull(), F.lit(name))
    return expr


def split_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good parsed messages, bad messages with a reason)."""
    parsed = parse_messages(messages).withColumn("reason", quarantine_reason())
    good = parsed.where(F.col("reason").isNull()).select("topic", "partition", "offset", "timestamp",
                                                         *MESSAGE_FIELDS)
    bad = parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value_text", "reason")
    return good, bad


PAYMENT_KEY = ["patient_number", "treatment_cost", "event_time"]


def append_new_payments(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Add the payments of a micro-batch that the table ``payments`` does not hold yet.

    The table itself remembers what was seen, so a repeat is known however late
    it comes, and no state grows in the executors' memory.  A batch has its own
    partition: run again after a stop, it replaces what it had written.  Only
    files with event times of the batch's range are read.
    """
    new = batch.dropDuplicates(PAYMENT_KEY).persist()
    try:
        first, last = new.agg(F.min("event_time"), F.max("event_time")).first()
        if first:
            seen = wh.table("payments").where((F.col("batch") != batch_id) & F.col("event_time").between(F.lit(first), F.lit(last)))
            # Stored first: a table can't be overwritten by a query that reads it.
            wh.overwrite_partition("payments", stored(new.join(seen, PAYMENT_KEY, "left_anti"), "new-payments"), "batch", str(batch_id))
    finally:
        new.unpersist()


def collect_payments(wh: Warehouse, messages: DataFrame, checkpoint: str) -> DataFrame:
    """Follow a message stream and store each unprocessed payment once; returns all payments so far."""
    schema = T.StructType([T.StructField("patient_number", T.LongType()), T.StructField("treatment_cost", T.DoubleType()),
                           T.StructField("event_time", T.TimestampType()), T.StructField("batch", T.LongType())])
    wh.create_partitioned("payments", schema, "batch")
    good = parse_messages(messages).where(quarantine_reason().isNull() & (F.col("treatment_status") == "Unprocessed"))
    payments = good.select(F.col("patient_id").alias("patient_number"), "treatment_cost", "event_time")

    def add(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch has a session of its own.
        append_new_payments(Warehouse(batch.sparkSession, wh.database, wh.root), batch, batch_id)

    (payments.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    wh.spark.catalog.refreshTable(wh.name("payments"))
    return wh.table("payments").drop("batch")


def with_contacts(payments: DataFrame, patient: DataFrame) -> DataFrame:
    """Payments with the current name, phone and email of their patient, null for unknown ones."""
    number = F.col("patient_number").cast("string")
    key = F.when(F.col("patient_number").between(0, 9_999_999_999), F.concat(F.lit("P"), F.lpad(number, 10, "0")))
    contacts = latest_per_key(patient, "patient_id", on_conflict="keep").select("patient_id", "name", "phone", "email")
    keyed = payments.withColumn("patient_id", key)
    return salted_join(keyed, contacts, "patient_id", hot_keys(keyed, "patient_id"), how="left").select(*PAYMENT_KEY, "name", "phone", "email")


def unprocessed_payment_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unprocessed payment once, with whom to contact about it."""
    wh = Warehouse.fresh(spark, "payment_followup")
    payments = collect_payments(wh, _message_source(spark, data_dir), f"{wh.root}/_checkpoint")
    return with_contacts(payments, read_table(spark, data_dir, "patient"))


def payment_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment messages and their total cost by event day and status, repeated deliveries counted once."""
    parsed = parse_messages(read_table(spark, data_dir, "transaction_messages")).where(quarantine_reason().isNull())
    status = F.lower(trim_space(F.col("treatment_status")))
    once = parsed.select("patient_id", "treatment_cost", status.alias("status"), "event_time").distinct()
    # The day in UTC, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    return once.groupBy(day.alias("event_day"), "status").agg(F.count("*").alias("messages"), F.sum("treatment_cost").alias("total_cost"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed messages and a quarantine of unparsable ones; returns the quarantine."""
    messages = spark.read.parquet(f"{data_dir.rstrip('/')}/transaction_messages.parquet")
    good, bad = split_quarantine(messages)
    wh = Warehouse.fresh(spark, "messages")
    wh.replace("payment_messages", good)
    return wh.replace("payment_quarantine", bad)
