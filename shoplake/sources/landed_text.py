"""Parsing landed files from their raw text lines.

The landed-lines table holds every line of every landed file (source_file,
line_no, line). Parsing it as a table, rather than re-reading files, keeps
the work in one distributed plan: each line is parsed by ``from_csv`` or
``from_json`` against the dataset's fixed schema.

The file's dataset comes from its folder (``raw/users/``,
``raw/transactions/``, JSON Lines ``.json`` click files). A delimited file's
format comes from its header line: a header with a tab marks the
tab-separated layout with an unnamed row index first, otherwise the file is
comma-separated. Header lines and empty lines are skipped; a trailing
carriage return belongs to the line end; values that don't fit their type
become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.datasets import CLICKS_SCHEMA, TRANSACTIONS_SCHEMA, USERS_SCHEMA


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _delimited(lines: DataFrame, folder: str, schema: StructType, dataset: str) -> DataFrame:
    files = lines.where(F.col("source_file").startswith(folder))
    headers = files.where(F.col("line_no") == 1).select(
        "source_file", F.col("line").contains("\t").alias("_tabbed"))
    body = (files.where(F.col("line_no") > 1)
            .withColumn("_text", F.regexp_replace("line", "\r$", ""))
            .where(F.length("_text") > 0)
            .join(headers, "source_file"))
    indexed = StructType([StructField("_row_index", StringType())] + list(schema.fields))
    tabbed = body.where("_tabbed").select(
        "source_file", "line_no", F.from_csv("_text", _ddl(indexed), {"sep": "\t"}).alias("_r"))
    comma = body.where(~F.col("_tabbed")).select(
        "source_file", "line_no", F.from_csv("_text", _ddl(schema), {"sep": ","}).alias("_r"))
    fields = [F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields]
    return (tabbed.select(F.lit(dataset).alias("dataset"), "source_file", "line_no", *fields)
            .unionByName(comma.select(F.lit(dataset).alias("dataset"), "source_file", "line_no", *fields)))


def parse_users(lines: DataFrame) -> DataFrame:
    return _delimited(lines, "raw/users/", USERS_SCHEMA, "users")


def parse_transactions(lines: DataFrame) -> DataFrame:
    return _delimited(lines, "raw/transactions/", TRANSACTIONS_SCHEMA, "transactions")


def parse_clicks(lines: DataFrame) -> DataFrame:
    rows = (lines.where(F.col("source_file").endswith(".json"))
            .withColumn("_text", F.regexp_replace("line", "\r$", ""))
            .where(F.length(F.trim("_text")) > 0))
    parsed = rows.select("source_file", "line_no", F.from_json("_text", CLICKS_SCHEMA).alias("_r"))
    return parsed.select(F.lit("clickstream").alias("dataset"), "source_file", "line_no",
                         *[F.col(f"_r.{f.name}").alias(f.name) for f in CLICKS_SCHEMA.fields])


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """All landed files parsed into one typed table: dataset, source_file,
    line_no and the union of the three schemas' columns (a column a dataset
    doesn't have is NULL)."""
    return (parse_users(lines)
            .unionByName(parse_transactions(lines), allowMissingColumns=True)
            .unionByName(parse_clicks(lines), allowMissingColumns=True))
