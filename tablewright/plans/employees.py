"""Employee register loads: staged employee batches merged insert-only into the register.

The register is stored partitioned by ``loaded_batch`` (the batch that inserted the
row; NULL for rows present before the first load). Each load writes only the
partitions of the batches it applies, with dynamic partition overwrite, so a rerun
or a replayed batch rewrites the same partitions and never doubles a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.incremental import (accepted_rows, audit, batch_status, key_violations, new_rows,
                                               next_versions, staged_rows)
from tablewright.operators.profile import check_key
from tablewright.operators.timeline import BROADCAST_ROWS
from tablewright.session import checkpoint_root, job_path, read_if_exists, table_path
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import replace_table

KEY = "serial_number"
BATCH = "batch_no"
COLUMNS = ["serial_number", "company_name", "employee_markme", "description", "leave"]
REGISTER_COLUMNS = COLUMNS + ["loaded_batch"]
HISTORY_COLUMNS = ["serial_number", "version", *COLUMNS[1:], "from_batch", "to_batch"]

STAGED_SCHEMA = T.StructType([
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("serial_number", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("employee_markme", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("leave", T.IntegerType()),
    T.StructField("staged_at", T.TimestampType()),
])
REGISTER_SCHEMA = T.StructType([
    T.StructField("serial_number", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("employee_markme", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("leave", T.IntegerType()),
])


def read_register_start(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REGISTER_SCHEMA).parquet(table_path(folder, "employees"))


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(table_path(folder, "employee_batches"))


def _write_partitions(df: DataFrame, path: str, by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def merge_batches(spark: SparkSession, start: DataFrame, staged: DataFrame, base: str) -> DataFrame:
    """Apply the staged batches to the register below ``base`` and return the audit rows.

    ``start`` seeds the register on first use. Rows inserted by the batches being applied
    (or later ones) are ignored when deciding what exists, so replaying a batch after a
    crash recomputes the same rows. Writes ``register``, ``rejects`` and ``audit``.
    """
    register_path, rejects_path, audit_path = (f"{base}/register", f"{base}/rejects", f"{base}/audit")
    if read_if_exists(spark, register_path) is None:
        seed = start.select(*COLUMNS).withColumn("loaded_batch", F.lit(None).cast("int"))
        _write_partitions(seed, register_path, "loaded_batch")
    register = spark.read.parquet(register_path)
    first = staged.select(F.min(BATCH)).scalar()
    existing = register.where(F.col("loaded_batch").isNull() | (F.col("loaded_batch") < first))

    status = batch_status(staged, KEY, BATCH, COLUMNS).checkpoint(eager=True)
    # With the status broadcast, staged rows are filtered where they are read and not shuffled by batch.
    decided = F.broadcast(status) if status.count() <= BROADCAST_ROWS else status
    inserted = new_rows(existing.select(KEY), staged, decided, KEY, BATCH, COLUMNS).checkpoint(eager=True)
    report = audit(status, inserted, existing.select(F.count(F.lit(1))).scalar(), BATCH)
    report = report.checkpoint(eager=True)

    rejected = (staged_rows(staged, BATCH, COLUMNS)
                .join(decided.where(F.col("status") == "rejected").select(BATCH), BATCH, "left_semi")
                .withColumn("reason", F.lit("batch breaks the serial_number key")))
    _write_partitions(rejected, rejects_path, BATCH)
    _write_partitions(inserted, register_path, "loaded_batch")
    _write_partitions(report, audit_path, BATCH)
    return report


def incremental_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge every staged batch into the register; return the register.

    With ``out`` the register kept there is continued. Without it each run starts from the
    ``employees`` table as it is now.
    """
    base = out or job_path(spark, folder, f"employee_load/{uuid.uuid4().hex}")
    merge_batches(spark, read_register_start(spark, folder), read_staged(spark, folder), base)
    register = spark.read.parquet(f"{base}/register")
    return register.withColumn("loaded_batch", F.col("loaded_batch").cast("int")).select(*REGISTER_COLUMNS)


def load_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per batch: loaded or rejected, and register row counts before and after."""
    base = out or job_path(spark, folder, f"employee_load/{uuid.uuid4().hex}")
    merge_batches(spark, read_register_start(spark, folder), read_staged(spark, folder), base)
    return spark.read.parquet(f"{base}/audit").select(
        "batch_no", "status", "rows_before", "rows_after", "rows_added")


def notices(report: DataFrame) -> DataFrame:
    """(batch_no, rows_added, subject, message) for each audited batch that added rows."""
    text = F.concat(F.lit("Added "), F.col("rows_added").cast("string"), F.lit(" rows"))
    return report.where(F.col("rows_added") > 0).select(
        BATCH, "rows_added", F.lit("Added rows").alias("subject"), text.alias("message"))


def employee_load_notices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the staged batches into the register and write one notice per batch that added rows."""
    base = out or job_path(spark, folder, f"employee_load/{uuid.uuid4().hex}")
    merge_batches(spark, read_register_start(spark, folder), read_staged(spark, folder), base)
    return replace_table(notices(spark.read.parquet(f"{base}/audit")), f"{base}/outbox")


def refreshed(register: DataFrame, staged: DataFrame) -> DataFrame:
    """The register with every key's newest accepted values; keys never staged keep theirs.

    Batches that break the key rule are ignored whole, as in the insert-only load.
    """
    accepted = batch_status(staged, KEY, BATCH, COLUMNS).where(F.col("status") == "loaded").select(BATCH)
    others = [c for c in COLUMNS if c != KEY]
    newest = (staged.join(accepted, BATCH, "left_semi").groupBy(KEY)
              .agg(F.max(F.struct(BATCH, *others)).alias("_new")))
    return register.join(newest, KEY, "full_outer").select(
        KEY, *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in others])


def refresh_register(spark: SparkSession, table: str, staged: DataFrame) -> DataFrame:
    """Empty the register table ``table`` of the catalog and load it with refreshed rows.

    One INSERT OVERWRITE does both, so readers never see it empty and its column names, order,
    types and location stay as declared. A rerun changes nothing.
    """
    checkpoint_root(spark)
    rows = refreshed(spark.table(table), staged).checkpoint(eager=True)
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def extend_history(spark: SparkSession, start: DataFrame, staged: DataFrame, path: str) -> DataFrame:
    """Bring the table of record versions at ``path`` up to date with ``staged`` and return it.

    ``start`` gives the first versions when there is no table yet. The table is partitioned by the
    batch that ended a version, with current versions in a partition of their own. A load reads and
    rewrites only that one and adds the versions it ends, however long the history is. Batches must come
    whole and in ascending order; applying them again changes nothing. Ended versions are written
    first, so a load that was cut short can be repeated.
    """
    checkpoint_root(spark)
    history = read_if_exists(spark, path)
    if history is None:
        current = start.select(*COLUMNS, F.lit(1).alias("version"), F.lit(None).cast("int").alias("from_batch"))
    else:
        current = history.where("to_batch is null")
    versions = next_versions(current, accepted_rows(staged, KEY, BATCH, COLUMNS), KEY, BATCH, COLUMNS).checkpoint(eager=True)
    _write_partitions(versions.where("to_batch is not null"), path, "to_batch")
    _write_partitions(versions.where("to_batch is null"), path, "to_batch")
    return spark.read.parquet(path).withColumn("to_batch", F.col("to_batch").cast("int")).select(*HISTORY_COLUMNS)


def employee_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of each employee's record with the batches that began and ended it.

    With ``out`` the history kept there is continued; without it a new one is started.
    """
    return extend_history(spark, read_register_start(spark, folder), read_staged(spark, folder),
                          out or job_path(spark, folder, f"employee_history/{uuid.uuid4().hex}"))


def batch_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged (batch, serial_number) pairs that break the key, with their distinct row count."""
    return key_violations(read_staged(spark, folder), KEY, BATCH, COLUMNS)


def register_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the employee register that break its primary key (NULL or repeated
    serial_number), with the row count and the reason; empty for a sound register."""
    return check_key(read_register_start(spark, folder), [KEY])


def stage_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Stage quoted employee CSV files (multi-line fields kept) into a fresh staging table;
    a malformed line fails the load."""
    rows = read_csv(spark, path, sep=",", schema=STAGED_SCHEMA, failfast=True, multiline=True)
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


_DISTINCT = f"SELECT DISTINCT batch_no, {', '.join(COLUMNS)} FROM employee_batches"

BATCH_KEY_VIOLATIONS_SQL = f"""
SELECT batch_no, serial_number, count(*) AS distinct_rows FROM ({_DISTINCT})
GROUP BY batch_no, serial_number HAVING serial_number IS NULL OR count(*) > 1"""

_STATUS = f"""
d AS ({_DISTINCT}),
bad AS (SELECT DISTINCT batch_no FROM (
          SELECT batch_no, serial_number, count(*) AS c FROM d GROUP BY batch_no, serial_number)
        WHERE serial_number IS NULL OR c > 1),
st AS (SELECT DISTINCT batch_no, CASE WHEN batch_no IN (SELECT batch_no FROM bad)
                                      THEN 'rejected' ELSE 'loaded' END AS status FROM employee_batches),
firsts AS (SELECT serial_number, arg_min(struct_pack(company_name, employee_markme, description, leave, batch_no), batch_no) AS r
           FROM d WHERE batch_no IN (SELECT batch_no FROM st WHERE status = 'loaded') GROUP BY serial_number),
ins AS (SELECT serial_number, r.company_name, r.employee_markme, r.description, r.leave,
               CAST(r.batch_no AS INTEGER) AS loaded_batch
        FROM firsts WHERE serial_number NOT IN (SELECT serial_number FROM employees))"""

INCREMENTAL_LOAD_SQL = f"""WITH {_STATUS}
SELECT serial_number, company_name, employee_markme, description, leave, NULL::INTEGER AS loaded_batch
FROM employees
UNION ALL SELECT * FROM ins"""

LOAD_AUDIT_SQL = f"""WITH {_STATUS},
per AS (SELECT st.batch_no, status,
               CASE WHEN status = 'loaded' THEN coalesce(a.n, 0) ELSE 0 END AS added
        FROM st LEFT JOIN (SELECT loaded_batch, count(*) AS n FROM ins GROUP BY loaded_batch) a
          ON a.loaded_batch = st.batch_no)
SELECT CAST(batch_no AS INTEGER) AS batch_no, status,
       CAST((SELECT count(*) FROM employees) + coalesce(sum(added) OVER w, 0) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM employees) + coalesce(sum(added) OVER w, 0) + added AS BIGINT) AS rows_after,
       CAST(added AS BIGINT) AS rows_added
FROM per WINDOW w AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

REGISTER_KEY_CHECK_SQL = """
SELECT serial_number, count(*) AS n,
       CASE WHEN serial_number IS NULL THEN 'null key' ELSE 'repeated key' END AS reason
FROM employees GROUP BY serial_number HAVING serial_number IS NULL OR count(*) > 1"""

EMPLOYEE_LOAD_NOTICES_SQL = f"""
SELECT batch_no, rows_added, 'Added rows' AS subject, 'Added ' || rows_added || ' rows' AS message
FROM ({LOAD_AUDIT_SQL}) WHERE rows_added > 0"""

EMPLOYEE_REGISTER_REFRESH_SQL = """
WITH rows AS (SELECT DISTINCT batch_no, serial_number, company_name, employee_markme, description, leave
              FROM employee_batches),
bad AS (SELECT batch_no FROM rows GROUP BY batch_no, serial_number HAVING serial_number IS NULL OR count(*) > 1),
newest AS (SELECT * EXCLUDE batch_no FROM rows WHERE batch_no NOT IN (SELECT batch_no FROM bad)
           QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY batch_no DESC) = 1)
SELECT * FROM newest
UNION ALL
SELECT serial_number, company_name, employee_markme, description, leave FROM employees
WHERE serial_number NOT IN (SELECT serial_number FROM newest)"""

EMPLOYEE_HISTORY_SQL = f"""WITH {_STATUS},
rows AS (
  SELECT serial_number, (company_name, employee_markme, description, leave) AS v, NULL::INTEGER AS b FROM employees
  UNION ALL
  SELECT serial_number, (company_name, employee_markme, description, leave), batch_no FROM d
  WHERE batch_no IN (SELECT batch_no FROM st WHERE status = 'loaded')),
marked AS (SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS begins FROM rows
           WINDOW w AS (PARTITION BY serial_number ORDER BY b NULLS FIRST))
SELECT serial_number, CAST(row_number() OVER w AS INTEGER) AS version, v[1] AS company_name, v[2] AS employee_markme,
       v[3] AS description, v[4] AS leave, b AS from_batch, lead(b) OVER w AS to_batch
FROM marked WHERE begins WINDOW w AS (PARTITION BY serial_number ORDER BY b NULLS FIRST)"""
