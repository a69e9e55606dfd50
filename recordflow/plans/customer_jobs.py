"""Batch jobs over ``crm_customers``: a customer table as its SQL endpoint returns it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import delimited, ordering, profiles
from recordflow.operators.sinks import CODECS, key_value_lines, write_compressed as write_codec, write_lines
from recordflow.session import table, work_dir

CUSTOMER_COLUMNS = [
    "customer_id",
    "full_name",
    "email",
    "city",
    "segment",
    "balance",
    "note",
    "created_at",
    "updated_at",
]


def customers(spark: SparkSession, base: str) -> DataFrame:
    """The customer table, its nine columns in table order, repeats included."""
    return table(spark, base, "crm_customers").select(*CUSTOMER_COLUMNS)


def dedupe_remote_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer id; the source's repeated copies are dropped."""
    return customers(spark, base).dropDuplicates(["customer_id"])


def preview(spark: SparkSession, base: str) -> DataFrame:
    """The first ten customers by id, all columns."""
    return ordering.preview(customers(spark, base), 10, "customer_id")


def export_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Every customer row as a record in each dialect; all five are written in one job."""
    records = delimited.all_dialect_records(customers(spark, base), keep=["customer_id"])
    delimited.write_all_dialects(records.select("dialect", "record"), work_dir(spark, "delimited"))
    return records.select("dialect", "customer_id", "record")


def csv_byte_identical_export(spark: SparkSession, base: str) -> DataFrame:
    """Every customer row in each dialect exactly as the CSV library's printer writes it; files too."""
    records = delimited.all_dialect_records(customers(spark, base), keep=["customer_id"], exact_printer=True)
    delimited.write_all_dialects(records.select("dialect", "record"), work_dir(spark, "delimited-exact"))
    return records.select("dialect", "customer_id", "record")


def export_delimited_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write every dialect in one job, parse them back and return the fields as text."""
    out = work_dir(spark, "delimited-roundtrip")
    delimited.write_all_dialects(delimited.all_dialect_records(customers(spark, base)), out)
    return delimited.read_all_dialects(spark, out, CUSTOMER_COLUMNS)


def write_key_values(spark: SparkSession, base: str, sep: str = "\t") -> DataFrame:
    """Email and city as ``key<sep>value`` lines, a null side left out; read back."""
    out = work_dir(spark, "key-values")
    write_lines(key_value_lines(customers(spark, base), "email", "city", sep), out, "line", "error")
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def write_compressed(spark: SparkSession, base: str) -> DataFrame:
    """The key/value lines written once per codec and read back: ``codec, line``."""
    lines = key_value_lines(customers(spark, base), "email", "city")
    out = work_dir(spark, "compressed")
    parts = []
    for codec in CODECS:
        path = f"{out}/{codec}"
        write_codec(lines, path, "line", codec)
        parts.append(spark.read.text(path, lineSep="\n").select(F.lit(codec).alias("codec"), F.col("value").alias("line")))
    return reduce(DataFrame.unionByName, parts)


def remote_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every column of the remote tables: nulls, distinct values, skew, key range and text width."""
    return profiles.profiles({name: table(spark, base, name) for name in ("crm_customers", "crm_accounts")})
