"""Diff consecutive deliveries of a programme, exposing changes that an insert-only load hides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, struct

from courseloom.functions.json_changes import diff_leaves
from courseloom.operators.dedup import keep_first
from courseloom.operators.numbering import add_row_numbers_per_group
from courseloom.operators.unnest import unnest
from courseloom.plans.documents.flatten import DOCUMENT_KEY
from courseloom.plans.documents.screening import programme_lines
from courseloom.workspace import materialize

_LINE_KEY = ["doc_seq", "entry_no"]
_VERSION_PAIR_KEY = ["programme_id", "doc_seq", "previous_doc_seq"]


def _pair_changed_versions(lines: DataFrame) -> DataFrame:
    """Return consecutive ``new`` and ``old`` versions of each programme whose digests differ."""
    digests = lines.select("programme_id", *DOCUMENT_KEY, "entry_no", "digest")
    deduped = materialize(
        keep_first(digests, ["programme_id", "doc_seq"], ["entry_no"]), "firsts"
    )
    numbered = add_row_numbers_per_group(
        deduped, ["programme_id"], DOCUMENT_KEY, "delivery"
    )
    version = struct(*_LINE_KEY, "digest")
    new_df = numbered.select("programme_id", "delivery", version.alias("new"))
    old_df = numbered.select(
        "programme_id", expr("delivery + 1 AS delivery"), version.alias("old")
    )
    return new_df.join(old_df, ["programme_id", "delivery"]).filter(
        "new.digest != old.digest"
    )


def diff_deliveries(documents: DataFrame) -> DataFrame:
    """List the values ``added``, ``removed`` or ``changed`` since a programme's previous delivery.

    Values are matched by JSON Pointer and compared as text, so formatting, escapes and key order
    are ignored. Only the first occurrence of a programme id in a document is used. Each pair of
    deliveries is diffed within a single row, and only the leaves that differ are returned.
    """
    lines = programme_lines(documents).dropna(subset="programme_id")
    lines = materialize(
        lines.withColumn("digest", sha2("programme_json", 256)), "programmes"
    )
    pairs = _pair_changed_versions(lines)
    for side in ("new", "old"):
        payloads = lines.select(struct(*_LINE_KEY, "digest"), "programme_json")
        pairs = pairs.join(payloads.toDF(side, f"{side}_json"), side)
    diffs = pairs.select(
        "programme_id",
        "new.doc_seq",
        "old.doc_seq",
        diff_leaves(col("old_json"), col("new_json")),
    ).toDF(*_VERSION_PAIR_KEY, "changes")
    return unnest(diffs, "changes", "change_no", *_VERSION_PAIR_KEY).drop("change_no")
