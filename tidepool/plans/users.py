"""User-table jobs: layout operations, typed records, folds, SQL aggregates and
range reads, plus the person JSON-lines jobs.

``users`` stands for a relational table (id, name, age).  Layout jobs expose
how Spark places rows (partition ids, coalescing, key placement); the
partition-dependent folds take an explicit bucket count so results never
depend on the physical layout.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.config import fresh_work_dir
from tidepool.operators import layout
from tidepool.operators.aggregates import fold_total, group_rows, observed_totals
from tidepool.operators.udf import map_partitions, register_mean_aggregate
from tidepool.sources.jdbc import range_read
from tidepool.sources.json_lines import parse_objects, quarantine
from tidepool.sources.tables import read_table


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def users_with_partition_id(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each user row tagged with the partition (0..n-1) that holds it."""
    return layout.with_partition_id(_users(spark, data_dir).repartition(n, "id"), "partition")


def users_partition_arrays(spark: SparkSession, data_dir: str, buckets: int = 4) -> DataFrame:
    """One array of sorted ids per non-empty bucket ``id mod buckets`` (glom)."""
    return layout.bucket_arrays(_users(spark, data_dir), F.pmod(F.col("id"), F.lit(buckets)).cast("int"),
                                "id", "bucket", "members", "ids")


def users_compacted(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The users rows in at most ``n`` partitions, merged without a shuffle."""
    return layout.compact(_users(spark, data_dir), n)


def users_partitioned_by_id(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Users placed in partition ``id mod n``; returns id and the partition holding it."""
    placed = layout.partition_by_key_mod(_users(spark, data_dir), "id", n)
    return layout.with_partition_id(placed, "partition").select("id", "partition")


def typed_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as typed records with integer columns widened to 64 bits."""
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("age", LongType())])
    return _users(spark, data_dir).to(schema)


def users_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole user records grouped by age band (age div 10), sorted by id."""
    users = _users(spark, data_dir)
    return group_rows(users, F.expr("age div 10").cast("int"), "band", ["id", "name", "age"], "id",
                      rows_out="users")


def age_fold_total(spark: SparkSession, data_dir: str, zero: int = 10, buckets: int = 2) -> DataFrame:
    """Global fold of ages; the zero applies once per bucket and once at the merge."""
    return fold_total(_users(spark, data_dir), "age", zero, buckets)


def age_total_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total age and row count gathered as a side result of another pass.

    The pass here is the doubled-ages job written to the no-op sink; the
    observation rides on it instead of a second scan.
    """
    observed, obs = observed_totals(_users(spark, data_dir), "age")
    doubled(observed).write.format("noop").mode("overwrite").save()
    metrics = obs.get
    return spark.createDataFrame([(int(metrics["rows"]), int(metrics["total"]))],
                                 "rows bigint, total_age bigint")


def _double_ages(batch: pa.RecordBatch) -> pa.RecordBatch:
    ages = pc.cast(batch.column("age"), pa.int64())
    return pa.RecordBatch.from_arrays([batch.column("id"), pc.multiply(ages, 2)], ["id", "doubled_age"])


def doubled(users: DataFrame) -> DataFrame:
    return map_partitions(users.select("id", "age"), _double_ages, "id bigint, doubled_age bigint")


def doubled_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-partition map (Arrow batches) doubling each age; nulls stay null."""
    return doubled(_users(spark, data_dir))


def sql_mean_age(spark: SparkSession, data_dir: str, name: str = "mean_age") -> DataFrame:
    """A mean aggregate registered by name and called from SQL over a view.

    The registered function merges per-partition (sum, count) buffers and
    finishes with the division, so the SQL statement's inner GROUP BY does the
    map-side update and only one small row per partition reaches it.  An empty
    table has the mean null.
    """
    register_mean_aggregate(spark, name)
    _users(spark, data_dir).createOrReplaceTempView("users_view")
    return spark.sql(f"""
        SELECT {name}(s, c) AS mean_age
        FROM (SELECT sum(CAST(age AS BIGINT)) AS s, count(age) AS c
              FROM users_view GROUP BY spark_partition_id()
              UNION ALL SELECT 0L, 0L)""")


def jdbc_range_read(spark: SparkSession, data_dir: str, lo: int = 2001, hi: int = 2003,
                    partitions: int = 3) -> DataFrame:
    """Rows with ``lo <= id <= hi`` read as ``partitions`` parallel id ranges,
    keeping the first two columns; the users table stands in for the
    database table (``sources.jdbc.read_jdbc_range`` is the database form)."""
    df, count = range_read(_users(spark, data_dir), "id", lo, hi, partitions, ["id", "name"])
    return df


# -- JSON lines of persons ---------------------------------------------------------

def person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_objects(read_table(spark, data_dir, "person_json"), "line", {"name": "string", "age": "bigint"})


def json_person_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Person JSON lines bound to (name string, age bigint); other lines go to ``quarantine_dir`` as text."""
    parsed = person_lines(spark, data_dir)
    quarantine(parsed, "line").write.parquet(quarantine_dir or fresh_work_dir(spark, "json-quarantine"))
    return parsed.where(F.col("_is_object")).select("name", "age")


def json_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age over the person records: sum and count buffers merged, then divided."""
    persons = person_lines(spark, data_dir).where(F.col("_is_object"))
    return persons.agg(F.count("age").alias("n"),
                       F.try_divide(F.sum("age").cast("double"), F.count("age").cast("double")).alias("mean_age"))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the exact jobs return, over views named after the tables.

USERS_PARTITION_ARRAYS_SQL = """
SELECT CAST(id % 4 AS INTEGER) AS bucket, count(*) AS members, list_sort(list(id)) AS ids FROM users GROUP BY id % 4
"""
USERS_COMPACTED_SQL = "SELECT id, name, age FROM users"
USERS_PARTITIONED_BY_ID_SQL = "SELECT id, CAST(id % 2 AS INTEGER) AS partition FROM users"
TYPED_USER_RECORDS_SQL = "SELECT id, name, CAST(age AS BIGINT) AS age FROM users"
USERS_BY_AGE_BAND_SQL = """
SELECT CAST(trunc(age / 10) AS INTEGER) AS band, count(*) AS members,
       list({'id': id, 'name': name, 'age': age} ORDER BY id) AS users
FROM users GROUP BY CAST(trunc(age / 10) AS INTEGER)
"""
AGE_FOLD_TOTAL_SQL = "SELECT CAST(coalesce(sum(age), 0) + 10 * 3 AS BIGINT) AS total FROM users"
AGE_TOTAL_OBSERVED_SQL = "SELECT count(*) AS rows, CAST(coalesce(sum(age), 0) AS BIGINT) AS total_age FROM users"
DOUBLED_AGES_SQL = "SELECT id, CAST(age AS BIGINT) * 2 AS doubled_age FROM users"
SQL_MEAN_AGE_SQL = "SELECT CAST(sum(age) AS DOUBLE) / count(age) AS mean_age FROM users"
JDBC_RANGE_READ_SQL = "SELECT id, name FROM users WHERE id BETWEEN 2001 AND 2003"

_PERSONS = """(SELECT
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
    CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.age' AS BIGINT) END AS age
  FROM (SELECT CAST(trim(line) AS JSON) AS j FROM person_json
        WHERE trim(line) <> '' AND json_valid(trim(line)) AND json_type(trim(line)) = 'OBJECT'))"""
JSON_PERSON_RECORDS_SQL = f"SELECT name, age FROM {_PERSONS}"
JSON_MEAN_AGE_SQL = f"SELECT count(age) AS n, CAST(sum(age) AS DOUBLE) / count(age) AS mean_age FROM {_PERSONS}"
