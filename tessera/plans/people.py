"""People records from JSON lines: loading, SQL lookup and derived columns.

``person_lines(line_no, line)`` holds one JSON object per line, some of them
broken.  Loading under a declared schema needs no inference pass and is the
form to use at scale; loading with inference scans the lines once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.session import fresh_folder
from tessera.sources.jsonlines import infer_schema, parse_lines
from tessera.sources.tables import read_table

PEOPLE_SCHEMA = StructType([StructField("age", IntegerType()), StructField("name", StringType())])


def load_people(spark: SparkSession, lines: DataFrame, schema: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """``(people, rejects)`` from JSON lines, under ``schema`` or an inferred one."""
    if schema is None:
        schema = infer_schema(lines, "line")
    return parse_lines(lines, "line_no", "line", schema)


def load_people_json_infer_job(spark: SparkSession, data_dir: str, rejects_folder: str | None = None) -> DataFrame:
    """People with an inferred schema; malformed lines are written to ``rejects_folder``, by default a new shared folder."""
    people, rejects = load_people(spark, read_table(spark, data_dir, "person_lines"))
    rejects.write.parquet(rejects_folder or fresh_folder(spark, "people-rejects"))
    return people


def load_people_json_schema_job(spark: SparkSession, data_dir: str, rejects_folder: str | None = None) -> DataFrame:
    """People under the declared schema; malformed lines are written to ``rejects_folder``, by default a new shared folder."""
    people, rejects = load_people(spark, read_table(spark, data_dir, "person_lines"), PEOPLE_SCHEMA)
    rejects.write.parquet(rejects_folder or fresh_folder(spark, "people-rejects"))
    return people


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_people(spark, read_table(spark, data_dir, "person_lines"), PEOPLE_SCHEMA)[0]


def people_aged(spark: SparkSession, people: DataFrame, age: int = 30, view: str = "people") -> DataFrame:
    """Register the people as a session view and select one age by SQL text."""
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_no, age, name FROM `{view}` WHERE age = :age", args={"age": age})


def people_age_lookup_job(spark: SparkSession, data_dir: str, age: int = 30) -> DataFrame:
    return people_aged(spark, _people(spark, data_dir), age)


def derived_ages(people: DataFrame) -> DataFrame:
    """Renamed, doubled, incremented and halved age; null age gives nulls."""
    age = F.col("age")
    return people.select("line_no", "name", age.alias("age_renamed"), (age * 2).alias("double_age"),
                         (age + 1).alias("add_one_age"), (age.cast("double") / 2).alias("half_age"))


def people_derived_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_ages(_people(spark, data_dir))


def as_records(people: DataFrame) -> DataFrame:
    """Each row as a JSON object text that keeps null values."""
    return people.select("line_no", F.to_json(F.struct("age", "name"), {"ignoreNullFields": "false"}).alias("record"))


def row_to_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_records(_people(spark, data_dir))
