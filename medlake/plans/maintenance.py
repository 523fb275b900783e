"""Table maintenance jobs: upserts, row changes, DDL changes and table facts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake import schemas
from medlake.functions.dates import trimmed_iso_date, utc_timestamp
from medlake.operators import maintenance as m
from medlake.plans.warehouse import split_by_arrival
from medlake.session import new_run_dir, unique_name
from medlake.sinks import read_csv, save_bucketed, write_csv
from medlake.sources.tables import read_feeds, read_table
from medlake.tables import Warehouse, ddl_columns

PATIENT_COLUMNS = schemas.PATIENT.names
CONTACT_COLUMNS = ["name", "address", "phone", "email"]


def _one_per_patient(wh: Warehouse, sides: dict[str, DataFrame], on_conflict: str) -> dict[str, DataFrame]:
    """Each side reduced to the latest row per patient.

    Where different rows share a patient's latest day, ``on_conflict="keep"``
    takes the fullest and adds the others to the table ``patient_conflicts``,
    with the name of their side; ``"fail"`` rejects them before anything is
    written.
    """
    newest = {side: m.latest_rows(rows, "patient_id") for side, rows in sides.items()}
    if on_conflict == "fail":
        for rows in newest.values():
            m.reject_conflicts(rows, "patient_id")
        return newest
    if on_conflict != "keep":
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    kept = {side: m.fullest_rows(rows, ["patient_id"]) for side, rows in newest.items()}
    left = [newest[side].subtract(kept[side]).withColumn("side", F.lit(side)) for side in sides]
    left = reduce(DataFrame.unionByName, left)
    if wh.exists("patient_conflicts"):
        wh.append("patient_conflicts", left)
    else:
        wh.replace("patient_conflicts", left)
    return kept


def upsert_patients(wh: Warehouse, batch: DataFrame, upsert=m.merge_upsert, on_conflict: str = "keep") -> DataFrame:
    """Apply a batch of patient rows to the stored table ``patient`` and return it.

    ``upsert`` is :func:`~medlake.operators.maintenance.merge_upsert` or
    ``patch_upsert``.  A rejected batch leaves the table as it was.
    """
    source = _one_per_patient(wh, {"source": batch}, on_conflict)["source"]
    return wh.replace("patient", upsert(wh.table("patient"), source, ["patient_id"]))


def _upsert_by_arrival(spark, data_dir, cutoff, on_conflict, upsert):
    wh = Warehouse.fresh(spark, "upsert")
    before, after = split_by_arrival(read_feeds(spark, data_dir, ["patient"]), cutoff)
    wh.replace("patient", _one_per_patient(wh, {"target": before["patient"]}, on_conflict)["target"])
    return upsert_patients(wh, after["patient"], upsert, on_conflict)


def merge_upsert_patients(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01",
                          on_conflict: str = "keep") -> DataFrame:
    """Merge the patient rows that arrived from ``cutoff`` on into the patient
    table: matched keys take the new row, new keys are added, others stay."""
    return _upsert_by_arrival(spark, data_dir, cutoff, on_conflict, m.merge_upsert)


def patch_upsert_patients(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01",
                          on_conflict: str = "keep") -> DataFrame:
    """Upsert the newer patient rows column by column; a null keeps the old value."""
    return _upsert_by_arrival(spark, data_dir, cutoff, on_conflict, m.patch_upsert)


def update_insurance_cost(spark: SparkSession, data_dir: str, insurer: str = "Cedar Shield",
                          factor: float = 1.10) -> DataFrame:
    """Raise one insurer's policy costs by a factor, rounded to cents."""
    wh = Warehouse.fresh(spark, "update")
    wh.replace("insurance", read_table(spark, data_dir, "insurance"))
    cost = F.round(F.col("insurance_cost") * F.lit(Decimal(str(factor))), 2).cast("decimal(12,2)")
    changed = m.update_where(wh.table("insurance"), F.col("insurance_company") == insurer,
                             {"insurance_cost": cost})
    return wh.replace("insurance", changed)


def delete_hospital_treatments(spark: SparkSession, data_dir: str,
                               hospital: str = "Adebel Medical Center") -> DataFrame:
    """Delete one hospital's treatment rows; rows with no hospital stay."""
    wh = Warehouse.fresh(spark, "delete")
    wh.replace("treatment", read_table(spark, data_dir, "treatment"))
    return wh.replace("treatment", m.delete_where(wh.table("treatment"), F.col("hospital") == hospital))


def insert_patients_with_defaults(spark: SparkSession, data_dir: str,
                                  load_time: dt.datetime | None = None) -> DataFrame:
    """Insert patient contacts by column list; last_change takes its declared
    default, the load time (a naive ``load_time`` is UTC)."""
    t = load_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if t.tzinfo:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse.fresh(spark, "insert_defaults")
    name = wh.name("patient_contact")
    spark.sql(f"CREATE TABLE {name} (patient_id STRING, name STRING, email STRING, "
              f"last_change TIMESTAMP DEFAULT TIMESTAMP'{t.isoformat(sep=' ')}+00:00') USING parquet "
              f"LOCATION '{wh.root}/patient_contact'")
    view = unique_name("_patient_rows")
    read_table(spark, data_dir, "patient").createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {name} (patient_id, name, email) SELECT patient_id, name, email FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return wh.table("patient_contact")


def stamp_patient_changes(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01", since: str = "2016-01-01",
                          old_stamp: str = "2021-01-01 00:00:00", change_time: str = "2024-01-01 00:00:00",
                          on_conflict: str = "keep") -> DataFrame:
    """Stamp inserted, changed and deleted patients between two snapshots.

    The old snapshot holds what arrived before ``cutoff``, the new one what
    arrived from ``since`` on: patients last sent before that are deleted.
    """
    patient = read_table(spark, data_dir, "patient")
    sides = {"old": patient.where(F.col("feed_date") < F.lit(cutoff).cast("date")),
             "new": patient.where(F.col("feed_date") >= F.lit(since).cast("date"))}
    one = _one_per_patient(Warehouse.fresh(spark, "stamp_changes"), sides, on_conflict)
    return m.stamp_changes(one["old"], one["new"], "patient_id", CONTACT_COLUMNS,
                           utc_timestamp(F.lit(old_stamp)), utc_timestamp(F.lit(change_time)))


def clone_medical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new table with medical_cost's schema, filled with its rows."""
    wh = Warehouse.fresh(spark, "clone")
    wh.replace("medical_cost", read_table(spark, data_dir, "medical_cost"))
    spark.sql(f"CREATE TABLE {wh.name('medical_cost_copy')} LIKE {wh.name('medical_cost')} "
              f"LOCATION '{wh.root}/medical_cost_copy'")
    spark.sql(f"INSERT INTO {wh.name('medical_cost_copy')} SELECT * FROM {wh.name('medical_cost')}")
    return wh.table("medical_cost_copy")


def add_staff_email_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the stored staff table with a text column ``email``."""
    wh = Warehouse.fresh(spark, "add_column")
    wh.replace("staff", read_table(spark, data_dir, "staff"))
    spark.sql(f"ALTER TABLE {wh.name('staff')} ADD COLUMNS (email STRING)")
    return wh.table("staff")


def retype_treatment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored treatment table with its date text as a date."""
    wh = Warehouse.fresh(spark, "retype")
    wh.replace("treatment", read_table(spark, data_dir, "treatment"))
    retyped = wh.table("treatment").withColumn("date_of_treatment", trimmed_iso_date(F.col("date_of_treatment")))
    return wh.replace("treatment", retyped)


def reset_table(wh: Warehouse, table: str, schema, action: str) -> DataFrame | None:
    """``create`` (if missing), ``truncate`` or ``drop`` a table."""
    if action == "create":
        if not wh.exists(table):
            wh.spark.sql(f"CREATE TABLE {wh.name(table)} ({ddl_columns(schema)}) USING parquet "
                         f"LOCATION '{wh.new_location(table)}'")
        return wh.table(table)
    if action == "truncate":
        return wh.truncate(table)
    if action == "drop":
        wh.drop(table)
        return None
    raise ValueError(f"unknown action {action!r}")


def reset_staff_table(spark: SparkSession, data_dir: str, action: str = "create") -> DataFrame:
    """Create the staff table when missing, empty it, or drop it."""
    wh = Warehouse.fresh(spark, "reset")
    schema = read_table(spark, data_dir, "staff").schema
    if action == "truncate":
        wh.replace("staff", read_table(spark, data_dir, "staff"))
    out = reset_table(wh, "staff", schema, action)
    return out if out is not None else spark.createDataFrame([], schema)


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases, tables and typed columns of a freshly loaded warehouse."""
    wh = Warehouse.fresh(spark, "describe")
    for name, df in read_feeds(spark, data_dir).items():
        wh.replace(name, df)
    return describe_database(wh)


def describe_database(wh: Warehouse) -> DataFrame:
    """One row per column of every table in the warehouse's database."""
    rows = []
    for t in sorted(wh.tables()):
        for i, c in enumerate(wh.spark.catalog.listColumns(f"{wh.database}.{t}")):
            rows.append((wh.database, t, i + 1, c.name, c.dataType, c.nullable))
    return wh.spark.createDataFrame(
        rows, "database string, table string, position int, column string, data_type string, nullable boolean")


NATURAL_KEY = ["patient_id", "treatment", "hospital", "date_of_treatment"]


def add_treatment_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every treatment row plus a stable key hashed from its natural key."""
    return read_table(spark, data_dir, "treatment").withColumn("surrogate_key", m.surrogate_key(NATURAL_KEY))


def save_bucketed_patients(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """Store patients as ORC hash-bucketed by patient_id."""
    wh = Warehouse.fresh(spark, "bucketed")
    save_bucketed(read_table(spark, data_dir, "patient"), wh.name("patient_bucketed"), "patient_id",
                  buckets, f"{wh.root}/patient_bucketed")
    return wh.table("patient_bucketed")


def export_patient_csv(spark: SparkSession, data_dir: str, single_file: bool = False,
                       out_dir: str | None = None) -> DataFrame:
    """Overwrite a folder with the patient table as headed CSV; read it back as text."""
    path = (out_dir or new_run_dir(spark, "export")) + "/patient_csv"
    write_csv(read_table(spark, data_dir, "patient"), path, mode="overwrite", single_file=single_file)
    text_schema = ", ".join(f"`{c}` string" for c in PATIENT_COLUMNS)
    return read_csv(spark, path, text_schema)


def union_distinct_cost_batches(spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01") -> DataFrame:
    """Two arrival batches of medical_cost stacked with repeated rows removed."""
    before, after = split_by_arrival(read_feeds(spark, data_dir, ["medical_cost"]), cutoff)
    return before["medical_cost"].unionByName(after["medical_cost"]).distinct()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the row count of each feed table side by side."""
    counts = [df.agg(F.count(F.lit(1)).alias(f"{name}_count"))
              for name, df in read_feeds(spark, data_dir).items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.crossJoin(c)
    return out


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every join type between medical_cost and insurance.

    Computed from per-key row counts on both sides (a partial aggregate), so
    no join result is built and a hot key costs one row.
    """
    key = "patient_id"
    left = read_table(spark, data_dir, "medical_cost").select(key)
    right = read_table(spark, data_dir, "insurance").select(key)
    lk = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("nl"))
    rk = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("nr"))
    per_key = lk.join(rk, key, "full")
    matched = F.col("nl").isNotNull() & F.col("nr").isNotNull()
    s = per_key.agg(
        F.sum(F.when(matched, F.col("nl") * F.col("nr"))).alias("inner"),
        F.sum(F.when(matched, F.col("nl"))).alias("semi"),
        F.sum(F.when(F.col("nr").isNull(), F.col("nl"))).alias("left_only"),
        F.sum(F.when(F.col("nl").isNull(), F.col("nr"))).alias("right_only"),
        F.count_if(F.col("nr").isNull()).alias("orphans"))
    nulls = left.agg(F.count_if(F.col(key).isNull()).alias("ln")).crossJoin(
        right.agg(F.count_if(F.col(key).isNull()).alias("rn")))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    t = s.crossJoin(nulls)
    rows = F.array(
        _coverage("inner", z("inner")),
        _coverage("left", z("inner") + z("left_only") + z("ln")),
        _coverage("right", z("inner") + z("right_only") + z("rn")),
        _coverage("full", z("inner") + z("left_only") + z("ln") + z("right_only") + z("rn")),
        _coverage("semi", z("semi")),
        _coverage("anti", z("left_only") + z("ln"), z("orphans")),
    )
    return t.select(F.explode(rows).alias("r")).select("r.join_type", "r.rows", "r.orphan_keys")


def _coverage(join_type, rows, orphans=None):
    orphan_keys = orphans if orphans is not None else F.lit(None).cast("bigint")
    return F.struct(F.lit(join_type).alias("join_type"), rows.alias("rows"), orphan_keys.alias("orphan_keys"))


def preview_treatments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n treatment rows in a fixed order, stored as a preview table."""
    tr = read_table(spark, data_dir, "treatment")
    order = [F.col(c).asc_nulls_first() for c in
             ["feed_date", "patient_id", "treatment", "hospital", "date_of_treatment", "treatment_cost"]]
    wh = Warehouse.fresh(spark, "preview")
    stored = wh.replace("treatment_preview", tr.orderBy(*order).limit(n))
    return stored.orderBy(*order)


_LATEST = """(SELECT DISTINCT * FROM patient WHERE patient_id IS NOT NULL AND {cond}
  QUALIFY rank() OVER (PARTITION BY patient_id ORDER BY feed_date DESC) = 1)
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY
    (name IS NOT NULL)::INT + (address IS NOT NULL)::INT + (phone IS NOT NULL)::INT + (email IS NOT NULL)::INT DESC,
    name DESC NULLS LAST, address DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST) = 1"""
_TARGET = "t AS (SELECT * FROM " + _LATEST.format(cond="feed_date < DATE '2021-01-01'") + ")"
_SOURCE = "s AS (SELECT * FROM " + _LATEST.format(cond="feed_date >= DATE '2021-01-01'") + ")"
MERGE_UPSERT_PATIENTS_SQL = f"""WITH {_TARGET}, {_SOURCE}
SELECT * FROM t WHERE patient_id NOT IN (SELECT patient_id FROM s) UNION ALL SELECT * FROM s"""
PATCH_UPSERT_PATIENTS_SQL = f"""WITH {_TARGET}, {_SOURCE}
SELECT coalesce(s.patient_id, t.patient_id) AS patient_id, coalesce(s.name, t.name) AS name,
  coalesce(s.address, t.address) AS address, coalesce(s.phone, t.phone) AS phone,
  coalesce(s.email, t.email) AS email, coalesce(s.feed_date, t.feed_date) AS feed_date
FROM s FULL JOIN t ON s.patient_id = t.patient_id"""
UPDATE_INSURANCE_COST_SQL = """SELECT patient_id, insurance_company, policy_number, coverage_amount,
  CASE WHEN insurance_company = 'Cedar Shield' THEN CAST(round(insurance_cost * 1.10, 2) AS DECIMAL(12,2))
       ELSE insurance_cost END AS insurance_cost, feed_date FROM insurance"""
DELETE_HOSPITAL_TREATMENTS_SQL = """SELECT * FROM treatment WHERE hospital IS NULL OR hospital <> 'Adebel Medical Center'"""
CLONE_MEDICAL_COST_SQL = "SELECT * FROM medical_cost"
ADD_STAFF_EMAIL_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS email FROM staff"
RETYPE_TREATMENT_DATE_SQL = """SELECT patient_id, treatment, treatment_cost, hospital,
  CASE WHEN regexp_matches(regexp_replace(date_of_treatment, '^\\s+|\\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  THEN CAST(try_strptime(regexp_replace(date_of_treatment, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END
  AS date_of_treatment, feed_date FROM treatment"""
RESET_STAFF_TABLE_SQL = "SELECT * FROM staff WHERE false"
SAVE_BUCKETED_PATIENTS_SQL = "SELECT * FROM patient"
EXPORT_PATIENT_CSV_SQL = """SELECT patient_id, name, address, phone, email, strftime(feed_date, '%Y-%m-%d') AS feed_date
FROM patient"""
UNION_DISTINCT_COST_BATCHES_SQL = "SELECT DISTINCT * FROM medical_cost"
TABLE_COUNTS_SQL = """SELECT (SELECT count(*) FROM patient) AS patient_count,
  (SELECT count(*) FROM medical_cost) AS medical_cost_count, (SELECT count(*) FROM insurance) AS insurance_count,
  (SELECT count(*) FROM treatment) AS treatment_count"""
JOIN_COVERAGE_SQL = """SELECT 'inner' AS join_type, (SELECT count(*) FROM medical_cost m JOIN insurance i USING (patient_id)) AS rows,
  CAST(NULL AS BIGINT) AS orphan_keys
UNION ALL SELECT 'left', (SELECT count(*) FROM medical_cost m LEFT JOIN insurance i USING (patient_id)), NULL
UNION ALL SELECT 'right', (SELECT count(*) FROM medical_cost m RIGHT JOIN insurance i USING (patient_id)), NULL
UNION ALL SELECT 'full', (SELECT count(*) FROM medical_cost m FULL JOIN insurance i ON m.patient_id = i.patient_id), NULL
UNION ALL SELECT 'semi', (SELECT count(*) FROM medical_cost m SEMI JOIN insurance i USING (patient_id)), NULL
UNION ALL SELECT 'anti', (SELECT count(*) FROM medical_cost m ANTI JOIN insurance i USING (patient_id)),
  (SELECT count(DISTINCT patient_id) FROM medical_cost m WHERE patient_id IS NOT NULL
     AND patient_id NOT IN (SELECT patient_id FROM insurance WHERE patient_id IS NOT NULL))"""
PREVIEW_TREATMENTS_SQL = """SELECT * FROM treatment ORDER BY feed_date NULLS FIRST, patient_id NULLS FIRST,
  treatment NULLS FIRST, hospital NULLS FIRST, date_of_treatment NULLS FIRST, treatment_cost NULLS FIRST LIMIT 10"""
STAMP_PATIENT_CHANGES_SQL = f"""WITH o AS (SELECT * FROM {_LATEST.format(cond="feed_date < DATE '2021-01-01'")}),
n AS (SELECT * FROM {_LATEST.format(cond="feed_date >= DATE '2016-01-01'")})
SELECT coalesce(n.patient_id, o.patient_id) AS patient_id,
  CASE WHEN n.patient_id IS NOT NULL THEN n.name ELSE o.name END AS name,
  CASE WHEN n.patient_id IS NOT NULL THEN n.address ELSE o.address END AS address,
  CASE WHEN n.patient_id IS NOT NULL THEN n.phone ELSE o.phone END AS phone,
  CASE WHEN n.patient_id IS NOT NULL THEN n.email ELSE o.email END AS email,
  CASE WHEN n.patient_id IS NOT NULL AND o.patient_id IS NOT NULL AND n.name IS NOT DISTINCT FROM o.name
        AND n.address IS NOT DISTINCT FROM o.address AND n.phone IS NOT DISTINCT FROM o.phone
        AND n.email IS NOT DISTINCT FROM o.email
       THEN TIMESTAMPTZ '2021-01-01 00:00:00+00' ELSE TIMESTAMPTZ '2024-01-01 00:00:00+00' END AS last_change,
  n.patient_id IS NULL AS deleted
FROM n FULL JOIN o ON n.patient_id = o.patient_id"""
