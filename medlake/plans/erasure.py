"""Removing the data of deleted patients wherever it is still held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.csvcells import normalise_name, split_cells
from medlake.functions.dates import strict_date, trim_space
from medlake.plans.warehouse import BATCH, FEED_NAMES, full_load
from medlake.sources import landing
from medlake.sources.tables import read_feeds, read_table
from medlake.streaming.payments import value_text
from medlake.tables import Warehouse, stored

FILES, MESSAGES = "feed_files", "transaction_messages"


def with_patient_cell(lines: DataFrame) -> DataFrame:
    """Landed ``lines`` with ``_id``, the patient of a data line, found by the name that its file's header gives the column."""
    names = F.transform(split_cells(F.col("header")), normalise_name)
    place = landing.headers(lines).groupBy("file_name").agg(F.min("header").alias("header")).select(
        F.col("file_name").alias("_file"), F.array_position(names, "patient_id").cast("int").alias("_at"))
    cell = trim_space(F.get(split_cells(F.col("line")), F.col("_at") - 1))
    return lines.join(place, F.col("file_name") == F.col("_file"), "left").withColumn(
        "_id", F.when((F.col("line_number") > 1) & (F.col("_at") > 0) & (cell != ""), cell)).drop("_file", "_at")


def deleted_patients(patient: DataFrame, lines: DataFrame, since: str) -> DataFrame:
    """``deleted``: the patients of the feed that neither it nor a landed patient file holds from the day ``since`` on."""
    day = strict_date(F.regexp_extract("file_name", "^landing/[^/]+/([^/]+)/", 1))
    landed = with_patient_cell(lines.where((landing.feed_of(F.col("file_name")) == "patient") & (day >= F.lit(since).cast("date"))))
    present = patient.where(F.col("feed_date") >= F.lit(since).cast("date")).select("patient_id").unionAll(landed.select("_id"))
    known = patient.where("patient_id is not null").select("patient_id").distinct()
    return known.join(present.distinct(), "patient_id", "left_anti").withColumnRenamed("patient_id", "deleted")


def _names_in(text: Column) -> list[Column]:
    """The patient ids that a message's ``text`` may stand for: itself, and the id with that number."""
    text = trim_space(text)
    number = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))
    return [text, F.when(number.between(0, 9_999_999_999), F.concat(F.lit("P"), F.lpad(number.cast("string"), 10, "0")))]


def without(rows: DataFrame, deleted: DataFrame, ids: list[Column]) -> DataFrame:
    """The ``rows`` none of whose ``ids`` is among the ``deleted``; null is nobody."""
    return reduce(lambda left, one: left.join(deleted, one == F.col("deleted"), "left_anti"), ids, rows)


def purge_patients(wh: Warehouse, since: str) -> DataFrame:
    """Remove the deleted patients from every table of the warehouse that holds patients, landed lines or messages.

    All tables are written anew and change places in one step.  A run that stops
    before it leaves the old tables, and with them the list of whom to remove,
    so it can simply be repeated.  Returns ``table_name``, ``removed_rows`` and
    ``kept_rows``.  Folders of replaced versions are not deleted here: the table
    ``replaced_files`` lists their files for the storage's own clean-up.
    """
    deleted = stored(deleted_patients(wh.table("patient"), wh.table(FILES), since), "deleted-patients")
    tables = [t for t in wh.tables() if t in (FILES, MESSAGES) or "patient_id" in wh.table(t).columns]
    following = wh.next_generation([*tables, "replaced_files"])
    counts, files = [], []
    for name in tables:
        old = wh.table(name)
        if name == FILES:
            kept = without(with_patient_cell(old), deleted, [F.col("_id")]).drop("_id")
        elif name == MESSAGES:
            first = F.split(value_text(F.col("value")), ",", 2)[0]
            kept = without(old, deleted, _names_in(value_text(F.col("key"))) + _names_in(first))
        else:
            kept = without(old, deleted, [F.col("patient_id")])
        if BATCH in old.columns:
            following.create_partitioned(name, old.schema, BATCH)
            # One batch at a time: a write to all of them at once would first sort every task's rows by batch.
            for (batch,) in old.select(BATCH).distinct().collect():
                following.overwrite_partition(name, kept.where(F.col(BATCH) == batch), BATCH, batch)
        else:
            following.replace(name, kept)
        left = following.table(name).agg(F.count("*").alias("kept_rows"))
        counts.append(old.agg(F.count("*").alias("n")).join(left).select(
            F.lit(name).alias("table_name"), (F.col("n") - F.col("kept_rows")).alias("removed_rows"), "kept_rows"))
        files.append(old.select(F.lit(name).alias("table_name"), F.col("_metadata.file_path").alias("file")).distinct())
    following.replace("replaced_files", reduce(DataFrame.unionAll, files))
    report = stored(reduce(DataFrame.unionAll, counts), "purged")
    wh.adopt(following, [*tables, "replaced_files"])
    return report


def purge_deleted_patients(spark: SparkSession, data_dir: str, since: str = "2016-01-01") -> DataFrame:
    """Load feeds, landed lines and payment messages, then remove the patients deleted from the patient feed from all of them."""
    wh = Warehouse.fresh(spark, "erasure")
    full_load(wh, read_feeds(spark, data_dir))
    for name in (FILES, MESSAGES):
        wh.replace(name, read_table(spark, data_dir, name))
    return purge_patients(wh, since).where(F.col("table_name").isin(*FEED_NAMES, FILES, MESSAGES))
