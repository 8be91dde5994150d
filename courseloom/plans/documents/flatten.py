"""Flatten documents into rows of programmes, semesters, placements, hours and holders.

``documents`` is a batch or streaming DataFrame with the columns ``doc_seq``, ``academic_year`` and
``doc``. Flattening is a narrow transformation: nothing is shuffled, deduplicated or dropped, except
that invalid documents produce no rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from courseloom.functions.json_reader import Path, read_json
from courseloom.operators.unnest import unnest
from courseloom.plans.documents import shape
from courseloom.session import limit_arrow_batch_size

DOCUMENT_KEY = ("academic_year", "doc_seq")

# Sort order for deduplication: source text order, with mandatory before elective.
LOAD_ORDER = (*DOCUMENT_KEY, "placement_no")
HOLDER_ORDER = (*LOAD_ORDER, "holder_no")

# Regexes for JSON's short escapes, and for an unpaired surrogate, which decodes to a question mark.
_OTHER_ESCAPES = dict(zip('"/\b\f\n\r\t', '"/bfnrt')) | {
    "\\": r"\\",
    "?": "u(?i:d[89a-f]..)",
}


def parse(documents: DataFrame, **paths: Path) -> DataFrame:
    """Parse each document, adding ``rejection`` (null if valid) and an array column per path."""
    limit_arrow_batch_size(documents.sparkSession)
    parsed = documents.withColumn("_parsed", read_json(col("doc"), **paths))
    return parsed.select(*documents.columns, "_parsed.*")


def nodes(documents: DataFrame, path: Path, number: str) -> DataFrame:
    """Return one row per value matching ``path``; ``number`` names its document position column."""
    return unnest(parse(documents, nodes=path), "nodes", number, *DOCUMENT_KEY)


def _read_nodes(
    documents: DataFrame,
    path: Path,
    number: str,
    get_columns: Callable[[DataFrame], dict[str, Column]],
) -> DataFrame:
    nodes_df = nodes(documents, path, number)
    columns = [column.alias(name) for name, column in get_columns(nodes_df).items()]
    return nodes_df.select(*DOCUMENT_KEY, number, *columns)


def programmes(documents: DataFrame) -> DataFrame:
    """Return one row per programme, numbered by ``programme_no`` within its document."""
    return _read_nodes(
        documents, shape.PROGRAMMES, "programme_no", shape.programme_columns
    )


def semesters(documents: DataFrame) -> DataFrame:
    """Return one row per semester, numbered by ``semester_seq``, with its programme's columns."""
    return _read_nodes(
        documents, shape.SEMESTERS, "semester_seq", shape.semester_columns
    )


def groups(documents: DataFrame) -> DataFrame:
    """Return one row per group, with ``group_no``, ``mandatory`` and its semester's columns."""
    return _read_nodes(documents, shape.GROUPS, "group_no", shape.group_columns)


def flatten_placement_records(documents: DataFrame, *keys: str) -> DataFrame:
    """Return one row per placement, numbered by ``placement_no``, with its group's columns.

    Each row also has ``course_key``, ``course_id`` and a ``course`` struct of the JSON ``keys``.
    """
    return _read_nodes(
        documents, shape.placements(*keys), "placement_no", shape.placement_columns
    )


def _with_course_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(shape.course_columns(col("course"))).drop("course")


def placements(documents: DataFrame) -> DataFrame:
    """Return :func:`flatten_placement_records` with the course fields as top-level columns."""
    return _with_course_columns(
        flatten_placement_records(documents, *shape.COURSE_VALUES)
    )


def _build_escape_pattern(character: str) -> str:
    """Build a regex matching any JSON escape of ``character``, without the leading backslash."""
    code_units = character.encode("utf-16-be").hex(" ", 2).split()
    hex_escape = r"\\".join(f"u(?i:{unit})" for unit in code_units)
    return (
        f"{hex_escape}|{_OTHER_ESCAPES[character]}"
        if character in _OTHER_ESCAPES
        else hex_escape
    )


def filter_containing_text(documents: DataFrame, text: str) -> DataFrame:
    """Keep documents containing ``text``, literally or JSON-escaped, to avoid parsing the rest."""
    doc = col("doc")
    full_pattern = "".join(
        rf"(?:\x{{{ord(char):x}}}|\\(?:{_build_escape_pattern(char)}))" for char in text
    )
    # The full pattern is slow, so evaluate it only if the document contains one of its escapes.
    any_escape = rf"\\(?:{'|'.join(map(_build_escape_pattern, text))})"
    return documents.filter(
        doc.contains(text) | doc.rlike(any_escape) & doc.rlike(full_pattern)
    )


def flatten_placements_for_acronym(documents: DataFrame, acronym: str) -> DataFrame:
    """Return the :func:`placements` of the programmes with exactly this acronym.

    Other programmes are not traversed, so ``placement_no`` counts only the matching placements.
    """
    path = shape.restrict_to_acronym(shape.placements(*shape.COURSE_VALUES), acronym)
    candidates = filter_containing_text(documents, acronym)
    records = _read_nodes(candidates, path, "placement_no", shape.placement_columns)
    return _with_course_columns(records)


def hours(courses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``course`` struct into one row per teaching type; unparsable hours are null."""
    return courses.select(*keep_cols, inline(col("course")[shape.HOURS])).select(
        *keep_cols,
        col("key").alias("type_acronym"),
        shape.read_count(col("value")).alias("contact_hours"),
    )


def holders(courses: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``course`` struct into one row per holder, numbered by ``holder_no``."""
    exploded = unnest(
        courses, shape.get_holder_entries(col("course")), "holder_no", *keep_cols
    )
    holders_df = exploded.withColumns(shape.holder_columns(col("value")))
    return holders_df.withColumnRenamed("key", "holder_key").drop("value")


def identified_holders(documents: DataFrame) -> DataFrame:
    """Return the holder rows of all placements, dropping those without a parsable ``staff_id``."""
    holders_df = holders(
        flatten_placement_records(documents, shape.HOLDERS), *LOAD_ORDER
    )
    return holders_df.dropna(subset="staff_id")
