"""Erase lecturers from the store and redact all their entries from the archived documents.

Holder entries are matched to staff ids with a join, so the id list can be arbitrarily large. Only
documents with a match are decoded again and rewritten; other valid documents stay byte-identical.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from courseloom.functions.json_reader import EACH, Step, record_type, text_of
from courseloom.functions.json_text import decode, encode
from courseloom.plans.documents import flatten
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.documents.shape import HOLDERS, read_id
from courseloom.sources.filesystem import scratch_scope
from courseloom.sources.store import ParquetStore
from courseloom.workspace import materialize

# Pickle this module with the UDF so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REDACTED_TYPE = pa.struct({"doc": pa.string(), "entries_removed": pa.int64()})


def _iter_holder_lists(root: dict) -> Iterator[tuple[None, dict]]:
    """Yield all holder lists, even inside arrays. Entries the caller deletes are not traversed."""
    stack = [root]
    while stack:
        node = stack.pop()
        if type(node) is dict and type(node.get(HOLDERS)) is dict:
            yield None, node[HOLDERS]
        children = node.values() if type(node) is dict else node
        stack += [child for child in children if type(child) in (dict, list)]


def _remove_holder_entries(text: str, raw_ids: list[str]) -> tuple[bytes, int]:
    root = decode(text)
    ids_to_remove = set(map(str.encode, raw_ids))
    removed_count = 0
    for _, holders in _iter_holder_lists(root):
        for key, holder in list(holders.items()):
            if type(holder) is dict and text_of(holder.get("userID")) in ids_to_remove:
                del holders[key]
                removed_count += 1
    return encode(root).encode(errors="backslashreplace"), removed_count


def _find_affected_documents(documents: DataFrame, staff_ids: DataFrame) -> DataFrame:
    """Find documents that are invalid (``withheld``) or have matching raw ids (``spellings``)."""
    path = Step(_iter_holder_lists), EACH.value_as("holder", record_type("userID"))
    holder_ids = flatten.parse(documents, holders=path).select(
        *DOCUMENT_KEY,
        col("rejection").isNotNull().alias("withheld"),
        explode_outer(array_distinct("holders.holder.userID")).alias("spelling"),
    )
    matched = holder_ids.join(
        staff_ids, read_id(col("spelling")) == col("staff_id"), "left"
    )
    by_document = matched.where("withheld OR staff_id IS NOT NULL").groupBy(
        *DOCUMENT_KEY, "withheld"
    )
    return materialize(
        by_document.agg(collect_set("spelling").alias("spellings")), "verdicts"
    )


def _redact_documents(documents: DataFrame, staff_ids: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_REDACTED_TYPE))
    def remove_holders(texts: pa.Array, raw_ids: pa.Array) -> pa.Array:
        pairs = zip(texts, raw_ids.to_pylist())
        rewritten = [
            _remove_holder_entries(text.as_py(), ids) if ids else None
            for text, ids in pairs
        ]
        return pa.array(rewritten, _REDACTED_TYPE)

    flagged = documents.join(
        _find_affected_documents(documents, staff_ids), list(DOCUMENT_KEY), "left"
    )
    withheld, doc = col("withheld"), col("doc")
    redacted = flagged.withColumn(
        "cleaned", remove_holders(when(~withheld, doc), "spellings")
    )
    outcome = (
        when(withheld, "withheld").when(~withheld, "erased").otherwise("unchanged")
    )
    return redacted.select(
        *documents.drop("doc", "outcome", "entries_removed").columns,
        outcome.alias("outcome"),
        zeroifnull("cleaned.entries_removed").alias("entries_removed"),
        when(withheld.isNull(), doc).otherwise(col("cleaned.doc")).alias("doc"),
    )


def erase_lecturers(
    store: ParquetStore, documents: DataFrame, staff_ids: DataFrame, archive_path: str
) -> DataFrame:
    """Delete each ``staff_id`` from the store and write the redacted documents to a new folder.

    Returns the documents with ``entries_removed`` and an ``outcome`` of ``unchanged``, ``erased``
    or ``withheld``. Invalid documents cannot be redacted, so they are withheld and their text is
    set to null. Redaction preserves all other content, key order and number formatting.

    No files are physically deleted. To complete the erasure, remove the old archive, previous table
    versions and the quarantine once they have no readers.
    """
    spark = store.spark
    with scratch_scope(spark, "erasure"), store.writing():
        ids = materialize(staff_ids.select("staff_id").dropna().distinct(), "staff-ids")
        redacted = _redact_documents(documents, ids)
        redacted.write.parquet(archive_path)
        store.create(["staff", "course_holder"])
        for name in ("course_holder", "staff"):
            rows_to_delete = store.read_as_filed(name).join(ids, "staff_id", "semi")
            store.rewrite(
                name,
                lambda df: df.join(ids, "staff_id", "anti"),
                touching=rows_to_delete,
            )
    return spark.read.schema(redacted.schema).parquet(archive_path)
