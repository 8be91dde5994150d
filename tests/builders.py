"""Builders for small test catalogues. All names and values are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from courseloom.schema import TABLES
from courseloom.sources.catalog import Catalog


def table(spark: SparkSession, ddl: str, rows) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def documents(
    spark: SparkSession, *contents, year: int = 2023, first_seq: int = 1
) -> DataFrame:
    """Build a documents DataFrame with one row per JSON string or dictionary."""
    texts = [
        json.dumps(content) if isinstance(content, dict) else content
        for content in contents
    ]
    rows = [(seq, year, text) for seq, text in enumerate(texts, first_seq)]
    return table(spark, "doc_seq bigint, academic_year int, doc string", rows)


class InMemoryCatalog(Catalog):
    """An in-memory catalogue. Unspecified tables are empty."""

    def __init__(self, spark: SparkSession, **rows):
        self.spark = spark
        self.rows = rows

    def read(self, name: str) -> DataFrame:
        return table(self.spark, TABLES[name].ddl, self.rows.get(name, []))


def copy_data_folder(source: str, target: Path, extra_rows: dict) -> str:
    """Copy a data directory, appending ``extra_rows`` to its tables."""
    for path in Path(source).glob("*.parquet"):
        if path.stem.startswith(("catalog_", "db_", "query_")):
            arrow_table = pq.read_table(path)
            extra_records = [
                dict(zip(arrow_table.schema.names, row))
                for row in extra_rows.get(path.stem, [])
            ]
            arrow_table = pa.concat_tables(
                [arrow_table, pa.Table.from_pylist(extra_records, arrow_table.schema)]
            )
            pq.write_table(arrow_table, target / path.name)
    return str(target)


def write_files(path: Path, contents: dict) -> str:
    """Write one file per entry in ``contents``, serializing non-string values as JSON."""
    path.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (path / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return str(path)


def make_holder(
    user_id, first_name="Ana", last_name="Horvat", teaching_title="doc."
) -> dict:
    return {
        "userID": user_id,
        "firstName": first_name,
        "lastName": last_name,
        "title": None,
        "teachingTitle": teaching_title,
    }


def course(
    course_id, name="Seminar", credits=5, hours=None, holders=(), **other
) -> dict:
    holders_by_id = {str(holder["userID"]): holder for holder in holders}
    fields = {"ISVU": course_id, "naziv": name, "ECTS": credits, "satnica": hours}
    return {**fields, "nositelji": holders_by_id, **other}


def groups(courses: dict) -> dict:
    return {"g": {"groupID": 1, "predmeti": courses}}


def make_semester(number, mandatory=None, elective=None) -> dict:
    return {
        "semester": number,
        "obvezni": groups(mandatory),
        "izborni": groups(elective),
    }


def make_programme(
    programme_id, *semesters, name="Informatika", acronym="PD-I", level="prva"
) -> dict:
    info = dict(
        ISVU=programme_id, akronim=acronym, razina=level, studij=name, modul=None
    )
    return {"Info": info, **{str(key): value for key, value in enumerate(semesters, 1)}}


def catalog(*programmes) -> dict:
    return {"section": {f"p{key}": value for key, value in enumerate(programmes)}}


def make_catalog_with_courses(*courses, programme_id=1) -> dict:
    return catalog(
        make_programme(programme_id, make_semester(1, dict(enumerate(courses))))
    )


_ANA = make_holder(7)
_SIME = make_holder(8, "Šime", teaching_title="pred.")
_ANA_PROMOTED = make_holder(7, teaching_title="prof.")

# Course 100 appears under two keys and course 103 twice under one key, with conflicting values.
TWO_PROGRAMMES = catalog(
    make_programme(
        10,
        make_semester(
            1,
            mandatory={
                "501": course(
                    100, "Programiranje", "5.0", {"P": "30", "V": 30}, [_ANA], erasmus=2
                ),
                "502": course(
                    101, "Seminar", 5, {"S": 15}, [_ANA, _SIME], erasmus=None
                ),
            },
        ),
        make_semester(
            2,
            elective={
                "503": course(102, "Praksa", 5, [], nositelji=[]),
                "504": course(103, "Tjelesni", 0, {"V": 30}, nositelji=None),
            },
        ),
        level="preddiplomski",
    ),
    make_programme(
        20,
        make_semester(
            1,
            mandatory={"505": course(104, "Seminar", 5, {"S": 30}, [_SIME])},
            elective={
                "601": course(
                    100, "Programiranje I", 5, {"P": 45}, [_ANA_PROMOTED], erasmus=9
                ),
                "504": course(103, "Tjelesni", 0, {"V": 60}),
            },
        ),
        name="Matematika",
        acronym="D-M",
        level="diplomski",
    ),
)
