"""Quarantine for landed lines that don't fit their file's layout.

A reader turns what doesn't fit into NULL, and the row rules then reject the
row without telling why. Here each damaged line is kept as it landed, with
what is wrong, so that the sender can mend it. Impossible values, such as a
negative age, and unreadable dates are left to the row rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from shoplake.datasets import TRANSACTIONS, USERS, Dataset
from shoplake.plans.landed_files import landing_day

DAMAGE = "source_file string, line_no int, problem string, line string"
WHOLE = r"^\s*[+-]?\d+\s*$"
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def split_fields(line: Column, separator: str) -> Column:
    """The fields of a delimited line as they stand, quotes included.

    A quoted field may hold the separator, and quotes after a backslash.
    """
    quoted = rf'"(?:[^"\\]++|\\.)*+"(?={separator}|$)'
    return F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(f"{separator}({quoted}|[^{separator}]*)"), F.lit(1))


def _unquoted(field: Column) -> Column:
    return F.when(field.rlike('^".*"$'), F.regexp_replace(field, '^"|"$', "")).otherwise(field)


def _field_problems(dataset: Dataset, first: Column) -> list[Column]:
    """For each number column of ``dataset``, its name if the field at its place is no such number."""
    found = []
    for place, column in enumerate(dataset.schema.fields):
        value = _unquoted(F.get("fields", first + place))
        if isinstance(column.dataType, IntegerType):
            fits = value.rlike(WHOLE) & F.trim(value).try_cast("int").isNotNull()
        elif isinstance(column.dataType, DoubleType):
            fits = value.rlike(DECIMAL)
        else:
            continue
        found.append(F.when((value != "") & ~fits, F.lit(column.name)))
    return found


def _is_one_object(text: Column) -> Column:
    """Whether a text is exactly one complete JSON object."""
    # More than one value, or text after the first, shows once the line stands within an array.
    within, twice = (F.json_array_length(F.concat(F.lit(o), text, F.lit(c))) for o, c in (("[", "]"), ("[[", "]]")))
    return text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & F.coalesce((within == 1) & (twice == 1), F.lit(False))


def damaged_lines(lines: DataFrame) -> DataFrame:
    """One row per damaged line and problem, from the raw lines (source_file, line_no, line) of landed files.

    Problems: ``fields`` (more or fewer than the file's header), the name of a
    number column whose field isn't such a number (NaN and infinity aren't),
    and ``json`` (a click line that isn't exactly one JSON object). Blank lines
    and headers are no damage; a carriage return belongs to the line's end.
    """
    rows = lines.select("source_file", "line_no", "line", F.regexp_replace("line", "\r$", "").alias("text"))
    rows = rows.where(F.trim(F.regexp_replace("text", r"\s", " ")) != "")
    delimited = F.col("source_file").startswith("raw/users/") | F.col("source_file").startswith("raw/transactions/")
    tabbed = F.col("text").contains("\t")
    headers = rows.where(delimited & (F.col("line_no") == 1)).select(
        "source_file", tabbed.alias("tabbed"), F.size(F.when(tabbed, split_fields(F.col("text"), "\t")).otherwise(split_fields(F.col("text"), ","))).alias("width"))
    body = rows.where(delimited & (F.col("line_no") > 1)).join(headers, "source_file").withColumn(
        "fields", F.when(F.col("tabbed"), split_fields(F.col("text"), "\t")).otherwise(split_fields(F.col("text"), ",")))
    first = F.col("tabbed").cast("int")  # a tabbed file's first field is a row number
    count = F.when(F.size("fields") != F.col("width"), F.lit("fields"))
    is_user = F.col("source_file").startswith("raw/users/")
    problems = F.when(is_user, F.array(count, *_field_problems(USERS, first))).otherwise(F.array(count, *_field_problems(TRANSACTIONS, first)))
    broken = rows.where(~delimited & ~_is_one_object(F.col("text"))).withColumn("problem", F.lit("json"))
    named = body.withColumn("problem", F.explode(F.array_compact(problems)))
    columns = ["source_file", "line_no", "problem", "line"]
    return named.select(columns).unionByName(broken.select(columns))


def quarantine(lines: DataFrame, target: str) -> DataFrame:
    """Write the damaged lines to ``target``, a folder per landing day, and return them.

    Days without damage, and those that ``lines`` doesn't hold, keep their folder.
    """
    (damaged_lines(lines).withColumn("landed_on", landing_day()).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("landed_on").parquet(target))
    return lines.sparkSession.read.schema(f"{DAMAGE}, landed_on date").parquet(target).drop("landed_on")
