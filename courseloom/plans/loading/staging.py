"""Parse a load's documents once into a columnar staging table shared by all load steps.

The n-th programme, semester, placement, etc. of a document are zipped into one row, with a struct
column per kind. One pass writes them all, and each step reads only the nested fields it needs.

Most staged rows contain only a placement or a holder. The few remaining rows form the *outline*,
which multi-table loads materialize separately so that each step can avoid a full table scan.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from courseloom.functions.arrays import struct_of
from courseloom.functions.json_reader import (
    EACH,
    Path,
    objects_with_keys,
    record_type,
    select_keys,
)
from courseloom.operators.constraints import any_null
from courseloom.operators.unnest import unnest
from courseloom.plans.documents import flatten, shape
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.documents.search import NESTED_KINDS
from courseloom.plans.quality import misfits
from courseloom.plans.views import SEMESTER_KEY, get_academic_years
from courseloom.workspace import (
    SMALL_DICTIONARY_OPTIONS,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class Incoming:
    """Flattened input rows for a load. DataFrames that no target table needs may be ``None``.

    ``outline`` has one struct column per row kind, so all kinds can be scanned in one pass. It may
    omit holders and placements with a complete key.
    ``offerings`` holds each offering's first placement, if already computed.
    """

    years: list[int]
    outline: DataFrame
    documents: DataFrame
    misfits: DataFrame | None = None
    levels: DataFrame | None = None
    teaching_types: DataFrame | None = None
    programmes: DataFrame | None = None
    semesters: DataFrame | None = None
    placements: DataFrame | None = None
    holders: DataFrame | None = None
    offerings: DataFrame | None = None

    def without_years(self, years: Sequence[int]) -> "Incoming":
        """Return a copy with the given years filtered out."""
        is_other_year = ~col("academic_year").isin(list(years))
        tables = {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }
        filtered = {name: df.filter(is_other_year) for name, df in tables.items()}
        return replace(
            self, years=[year for year in self.years if year not in years], **filtered
        )


# Maps each target table to the Incoming field it is loaded from.
SOURCE_BY_TABLE = {
    "academic_year": "documents",
    "level": "levels",
    "teaching_type": "teaching_types",
    "programme": "programmes",
    "semester": "semesters",
    "semester_year": "semesters",
    "course": "placements",
    "course_year": "placements",
    "staff": "holders",
    "course_hours": "placements",
    "course_holder": "placements",
    "semester_course": "placements",
}

# Fields each table needs from a placement's course record, in addition to the id.
_COURSE_KEYS_BY_TABLE = {
    "course": shape.COURSE_VALUES,
    "course_year": ("erasmus",),
    "course_hours": (shape.HOURS,),
    "course_holder": (shape.HOLDERS,),
}

_FIELD_MAPPINGS = (
    *misfits.FIELD_MAPPINGS,
    misfits.FieldMapping("razina", "levels.level._text", "level", "level_name"),
    misfits.FieldMapping(
        "satnica.key", "teaching_types.type_acronym", "teaching_type", "type_acronym"
    ),
)


def _level_columns(node: Column) -> dict[str, Column]:
    return {"level_name": node["level"]["_text"]}


def _placement_columns(node: Column) -> dict[str, Column]:
    columns = shape.placement_columns(node)
    required = (
        "programme_id",
        "semester_no",
        "mandatory",
        "course_key",
        "course_id",
        "course",
    )
    return {name: columns[name] for name in required}


def _holder_columns(node: Column) -> dict[str, Column]:
    return {"holder_key": node["holder_key"], **shape.holder_columns(node["holder"])}


# Per node kind: the column extractor, and the column holding the node's position in its document.
_COLUMN_EXTRACTORS = {
    "levels": _level_columns,
    "programmes": shape.programme_columns,
    "semesters": shape.semester_columns,
    "placements": _placement_columns,
    "holders": _holder_columns,
}
_POSITION_COLUMNS = {
    "programmes": "programme_no",
    "semesters": "semester_seq",
    "placements": "placement_no",
    "holders": "entry_no",
}

# These kinds produce far more rows per document than the others.
_HIGH_VOLUME_KINDS = ("placements", "holders")


def _paths(tables: Sequence[str]) -> dict[str, Path]:
    # Match levels, teaching types and staff at any depth, including in drafts and prerequisites.
    any_depth = objects_with_keys("razina", shape.HOURS, shape.HOLDERS)
    level = (
        select_keys("razina")
        .of_any_kind()
        .value_as("level", record_type("_kind", "_text"))
    )
    entry = EACH.of_any_kind()
    holder = entry.key_as("holder_key").value_as(
        "holder", record_type(*shape.HOLDER_KEYS)
    )
    course_keys = [
        key for table in tables for key in _COURSE_KEYS_BY_TABLE.get(table, ())
    ]
    paths = {
        "levels": (any_depth, level),
        "teaching_types": (
            any_depth,
            select_keys(shape.HOURS),
            entry.key_as("type_acronym"),
        ),
        "holders": (any_depth, select_keys(shape.HOLDERS), holder),
        "programmes": shape.PROGRAMMES,
        "semesters": shape.SEMESTERS,
        "placements": (
            *shape.COURSE_LISTS,
            shape.each_course(*course_keys, of_holders=["userID"]),
        ),
    }
    required_sources = {SOURCE_BY_TABLE[table] for table in tables}
    return {name: path for name, path in paths.items() if name in required_sources}


def _build_row_arrays(
    paths: dict[str, Path], tables: Sequence[str]
) -> dict[str, Column]:
    """Build one array column per row kind from the parsed document."""
    arrays = {name: col(name) for name in paths}
    if "levels" in paths:
        scalars = F.filter(
            "levels", lambda node: ~node["level"]["_kind"].isin(*NESTED_KINDS)
        )
        arrays["levels"] = array_distinct(scalars)
    if "teaching_types" in paths:
        acronyms = array_distinct("teaching_types.type_acronym")
        arrays["teaching_types"] = arrays_zip(acronyms.alias("type_acronym"))
    mappings = [mapping for mapping in _FIELD_MAPPINGS if mapping.table in tables]
    if mappings:
        arrays["misfits"] = misfits.collect_invalid_values(mappings)
    return arrays


def _build_document_metadata(
    documents: DataFrame, refusal: Column, extra_columns: Iterable[str]
) -> Column:
    """Build the document-level metadata struct, treating a ``refusal`` as a rejection."""
    rejection = coalesce(refusal, "rejection")
    return struct(
        *documents.drop(*DOCUMENT_KEY, "doc", "refusal", "part_no").columns,
        *extra_columns,
        rejection.alias("rejection"),
        when(rejection.isNotNull(), col("doc")).alias("doc"),
    )


def stage_documents(
    documents: DataFrame,
    tables: Sequence[str],
    folder: str | None = None,
    **extra_paths: Path,
) -> Incoming:
    """Flatten and materialize the data the tables need. Only rejected documents keep their text.

    A document with a non-null ``refusal`` is rejected for that reason. A split document arrives as
    multiple rows ordered by ``part_no``. Values extracted by ``extra_paths`` are added to the
    document rows.
    """
    paths = _paths(tables)
    refusal = (
        col("refusal") if "refusal" in documents.columns else lit(None).cast("string")
    )
    arrays = {
        name: when(refusal.isNull(), rows)
        for name, rows in _build_row_arrays(paths, tables).items()
    }
    arrays["documents"] = F.array(
        _build_document_metadata(documents, refusal, extra_paths)
    )
    zipped = arrays_zip(
        *[coalesce(array, F.array()).alias(name) for name, array in arrays.items()]
    )
    parsed = flatten.parse(documents, **paths, **extra_paths)
    if "part_no" in documents.columns:
        nodes = unnest(parsed, zipped, "node_no", *DOCUMENT_KEY, "part_no")
        nodes = nodes.withColumn(
            "node_no", expr("shiftleft(bigint(part_no), 32) + node_no")
        )
    else:
        nodes = unnest(parsed, zipped, "node_no", *DOCUMENT_KEY)
    typed_columns = {
        name: when(col(name).isNotNull(), struct_of(extract(col(name))))
        for name, extract in _COLUMN_EXTRACTORS.items()
        if name in arrays
    }
    years = sort_array(collect_set("academic_year"))
    nodes = nodes.withColumns(typed_columns)
    staged, metrics = materialize_with_metrics(
        nodes, "nodes", folder, SMALL_DICTIONARY_OPTIONS, years=years
    )
    outline = staged
    # Without placements the outline skips few rows, and without semesters few steps benefit.
    if "placements" in paths and "semesters" in paths:
        outline = materialize(
            _build_outline(staged).hint("rebalance"), "outline", folder
        )
    return _build_incoming(staged, outline, metrics["years"])


def read_staged(spark: SparkSession, folder: str) -> Incoming:
    """Read the output of a :func:`stage_documents` call that staged all tables."""
    staged = spark.read.parquet(f"{folder}/nodes")
    outline = spark.read.schema(_build_outline(staged).schema).parquet(
        f"{folder}/outline"
    )
    return _build_incoming(staged, outline, get_academic_years(outline))


def _get_row_kinds(staged: DataFrame) -> list[str]:
    return [
        name
        for name in staged.columns
        if name not in (*DOCUMENT_KEY, "part_no", "node_no")
    ]


def _build_outline(staged: DataFrame) -> DataFrame:
    """Drop all holders, and the placements that have a complete key."""
    has_null_key = any_null(
        [f"placements.{name}" for name in (*SEMESTER_KEY, "course_id")]
    )
    rows = staged.drop("holders").withColumn(
        "placements", when(has_null_key, col("placements"))
    )
    return rows.dropna("all", subset=_get_row_kinds(rows))


def _build_incoming(
    staged: DataFrame, outline: DataFrame, years: list[int]
) -> Incoming:
    def select_rows(name: str) -> DataFrame:
        table = staged if name in _HIGH_VOLUME_KINDS else outline
        position = (
            [col("node_no").alias(_POSITION_COLUMNS[name])]
            if name in _POSITION_COLUMNS
            else []
        )
        return table.filter(col(name).isNotNull()).select(
            *DOCUMENT_KEY, *position, f"{name}.*"
        )

    with_positions = {
        name: col(name).withField(position, col("node_no"))
        for name, position in _POSITION_COLUMNS.items()
        if name in outline.columns
    }
    flattened = {name: select_rows(name) for name in _get_row_kinds(staged)}
    return Incoming(years, outline.withColumns(with_positions), **flattened)
