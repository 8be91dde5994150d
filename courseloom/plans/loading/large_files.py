"""Load one very large catalogue file per year in chunks, with the same result as a whole-file read.

The chunks of a file are parsed once, in parallel. The file is then validated from the staged data,
so an error even in its last byte prevents the entire file from being loaded.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    get,
    lit,
    struct,
    to_json,
    when,
)

from courseloom.functions.json_reader import EACH, select_keys
from courseloom.operators.dedup import keep_first
from courseloom.plans.documents import shape
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.loading.files import with_document_row_counts
from courseloom.plans.loading.loader import prepared_load
from courseloom.plans.loading.quarantine import Quarantine
from courseloom.plans.loading.staging import Incoming, stage_documents
from courseloom.plans.views import get_academic_years
from courseloom.schema import TABLE_NAMES
from courseloom.sources.filesystem import scratch_folder
from courseloom.sources.large_json import read_json_chunks
from courseloom.sources.store import ParquetStore
from courseloom.workspace import materialize

_PROGRAMME_PATH_KEYS = ["section_key", "programme_key"]

_DIRECT_HOLDERS_PATH = (
    select_keys(shape.HOLDERS),
    EACH.of_any_kind().key_as("holder_key"),
)
_OUTER_HOLDER_PATHS = {
    "of_root": _DIRECT_HOLDERS_PATH,
    "of_section": (EACH, *_DIRECT_HOLDERS_PATH),
}


def find_first_errors(chunks: DataFrame) -> DataFrame:
    """Return the first invalid chunk of each invalid file, with its ``rejection`` reason."""
    sections = chunks.filter("doc_seq = section_start").withColumns(
        {"section_start": lit(None), "programme_key": lit(None)}
    )
    siblings = chunks.dropna(subset="programme_key").unionByName(sections)
    duplicate_keys = (
        siblings.groupBy(
            "academic_year", "file_name", "section_start", *_PROGRAMME_PATH_KEYS
        )
        .agg(count("*").alias("uses"), F.max("doc_seq").alias("doc_seq"))
        .filter("uses > 1")
        .withColumns(
            {
                "rejection": lit("repeated_key"),
                "doc": to_json(struct(_PROGRAMME_PATH_KEYS)),
            }
        )
    )
    columns = [*DOCUMENT_KEY, "file_name", *_PROGRAMME_PATH_KEYS, "rejection", "doc"]
    errors = (
        chunks.dropna(subset="rejection")
        .select(columns)
        .union(duplicate_keys.select(columns))
    )
    return keep_first(errors, ["academic_year"], ["doc_seq", "rejection"])


def _restore_holder_order(holders: DataFrame, chunks: DataFrame) -> DataFrame:
    """Order holders by where their parent starts, which for the root or a section is an earlier chunk."""
    root_count = array_size("of_root")
    section_count = array_size("of_section")
    outer_holder_chunks = materialize(
        chunks.filter(root_count + section_count > 0), "outer-holders"
    )
    if outer_holder_chunks.isEmpty():
        return holders
    entry_no = col("entry_no")
    depth = (
        when(entry_no <= root_count, 0)
        .when(entry_no <= root_count + section_count, 1)
        .otherwise(2)
    )
    sort_keys = {
        "doc_seq": get(array(lit(0), "section_start", "doc_seq"), depth),
        "entry_no": struct(depth.alias("depth"), "doc_seq", "entry_no"),
    }
    return (
        holders.join(outer_holder_chunks, list(DOCUMENT_KEY), "left")
        .withColumns(sort_keys)
        .select(holders.columns)
    )


def _merge_file_chunks(staged: Incoming) -> Incoming:
    errors = materialize(find_first_errors(staged.documents), "faults")
    valid = staged.without_years(get_academic_years(errors))
    holders = _restore_holder_order(valid.holders, valid.documents)
    documents = valid.documents.select(errors.columns).union(errors)
    return replace(valid, documents=documents, holders=holders)


def load_large_files(
    spark: SparkSession,
    paths_by_year: Mapping[int, str],
    store_path: str,
    **read_options: int
) -> DataFrame:
    """Load each academic year's file into the store at ``store_path``, and return its programmes.

    Each row has the programme's ``byte_offset``, keys and id, its number of ``placements``, and the
    number of offerings and placements it added. An invalid file is skipped entirely. Its first
    invalid chunk is quarantined, with the chunk's byte offset as ``doc_seq``.
    ``read_options`` are passed to :func:`courseloom.sources.large_json.read_json_chunks`.
    """
    store = ParquetStore(spark, store_path)
    with scratch_folder(spark, "staging") as scratch, prepared_load(
        store, folder=scratch
    ) as get_load_run:
        chunks = read_json_chunks(spark, paths_by_year, **read_options)
        incoming = _merge_file_chunks(
            stage_documents(chunks, TABLE_NAMES, scratch, **_OUTER_HOLDER_PATHS)
        )
        deltas = get_load_run().add(incoming, Quarantine.beside(store))

        programmes = incoming.programmes.join(incoming.documents, list(DOCUMENT_KEY))
        summary = with_document_row_counts(
            programmes.select(*DOCUMENT_KEY, *_PROGRAMME_PATH_KEYS, "programme_id"),
            placements=incoming.placements,
            offering_rows=deltas["course_year"].rows,
            placement_rows=deltas["semester_course"].rows,
        )
        return materialize(
            summary.withColumnRenamed("doc_seq", "byte_offset"), "receipt"
        )
