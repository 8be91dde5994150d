"""Exact deduplication of a growing corpus, as a stateful stream.

The first stream hashes each new text once and appends it to a narrow ledger table. The second keeps
one RocksDB state row per digest, with no expiry: the retained identifier, the copy count, and the
locator (file and row) of the first text with that digest. State holds no text. When a digest
matches, both texts are fetched by locator and compared byte for byte.

Duplicates are pre-aggregated before the stateful shuffle, so a heavily duplicated text sends only
one row per task. Every step can be replayed after a failure.

Batch outputs are compacted in tiers, sixteen at a time. The history of a million batches is
therefore read from a few dozen directories, and has been rewritten four times.
"""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    now,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from courseloom.llm.corpus import normalize_whitespace
from courseloom.operators.joins import aggregate_for_skew_join
from courseloom.operators.multisets import union_all
from courseloom.operators.numbering import add_row_numbers_and_count
from courseloom.sources import filesystem
from courseloom.streaming.inbox import (
    run_available_now,
    read_inbox,
    create_stream_session,
)
from courseloom.workspace import materialize

_DOCUMENTS_DDL = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_IDENTIFIER_TYPE = f"struct<unnamed: boolean, doc_id: bigint, locator: {_LOCATOR_TYPE}>"
_CHANGES_DDL = f"digest binary, document {_IDENTIFIER_TYPE}, keeper {_IDENTIFIER_TYPE}, copies bigint"
_COLLISIONS_DDL = f"digest binary, document {_IDENTIFIER_TYPE}, text string"

# Per-fetch limits on locators broadcast (as 8-byte hashes) and on files listed in the scan filter.
_BROADCAST_LOCATORS = 1_000_000
_NAMED_FILES = 10_000

# Approximate lower bound on the ratio of a document's size to the size of its ledger entry.
_STATE_SIZE_RATIO = 16

_RECORDS_PER_FOLD = 16


def _build_locator(metadata: Column | None = None) -> Column:
    metadata = col("_metadata") if metadata is None else metadata
    file = metadata["file_path"].alias("file")
    row = metadata["row_index"].alias("row")
    return struct(file, row).alias("locator")


def _iter_broadcast_batches(
    locators: DataFrame,
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield ``(files, locators)`` batches small enough to broadcast, in locator order."""
    numbered, count = add_row_numbers_and_count(locators, ["locator"], "number")
    row_number, last_row = col("number"), 0
    while True:
        candidates = numbered.filter(
            row_number.between(last_row + 1, last_row + _BROADCAST_LOCATORS)
        )
        last_row_by_file = dict(
            candidates.groupBy("locator.file")
            .max("number")
            .sort("file")
            .take(_NAMED_FILES)
        )
        last_row = max(last_row_by_file.values(), default=0)
        yield list(last_row_by_file), candidates.filter(row_number <= last_row)
        if last_row == count:
            return


class ExactDeduplicator:
    """Deduplicates the Parquet file or directory ``source``, storing its state in ``folder``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Texts are never truncated, and an empty source produces no decisions. The source may
    be partitioned. Files may be added at any time, but must not change afterwards.
    ``digest_bytes`` truncates the SHA-256 digests; the result is still exact.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest_bytes: int = 32
    ):
        self.spark = spark
        # A single file can only be streamed as a glob, and a partitioned directory only as a path.
        is_file = filesystem.is_file(spark, source)
        self.source = re.sub(r"([^/]+)\Z", r"{\1}", source) if is_file else source
        self.folder = folder
        self.digest_bytes = digest_bytes

    def catch_up(self, bytes_per_batch: int | None = None) -> None:
        """Process the files added since the last call, resuming from the checkpoints."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        session = create_stream_session(self.spark, num_partitions)
        identifier = struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", _build_locator()
        )
        entries = read_inbox(
            session, self.source, _DOCUMENTS_DDL, bytes_per_batch
        ).select(
            self._digest(normalize_whitespace()),
            identifier.alias("document"),
            now().alias("seen_at"),
        )
        ledger_path = f"{self.folder}/ledger"
        run_available_now(
            entries.writeStream.option("path", ledger_path), f"{self.folder}/hashing"
        )

        ledger_bytes = bytes_per_batch and bytes_per_batch // _STATE_SIZE_RATIO + 1
        new_entries = read_inbox(session, ledger_path, entries.schema, ledger_bytes)
        state = new_entries.groupBy("digest").agg(
            F.min(struct("seen_at", "document"))["document"]["locator"].alias(
                "original"
            ),
            F.min("document").alias("keeper"),
            F.count("*").alias("copies"),
        )
        changes = new_entries.drop("seen_at").unionByName(
            state, allowMissingColumns=True
        )
        writer = changes.writeStream.outputMode("update").foreachBatch(
            self._finish_batch
        )
        run_available_now(writer, f"{self.folder}/state")

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each input row.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.

        Exactly one row per duplicate group is kept: the one with the smallest id, regardless of
        arrival order. Null ids sort last, and ties are broken by file and row position.
        """
        entries, state, collisions = self._recorded(self._history())
        grouped = entries.join(state, "digest")
        if not collisions.isEmpty():
            grouped = self._part_collisions(grouped, collisions)
        return grouped.select(
            "document.doc_id",
            col("group.keeper.doc_id").alias("keep_id"),
            col("group.copies").alias("group_size"),
            (col("document") == col("group.keeper")).alias("kept"),
            "digest",
            "document.locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows processed so far, with all source columns."""
        documents = self.spark.read.parquet(self.source)
        locator = _build_locator(documents.metadataColumn("_metadata"))
        rows = documents.select(locator, struct("*").alias("row"))
        return rows.join(self.decisions().filter("kept"), "locator", "semi").select(
            "row.*"
        )

    def _finish_batch(self, batch: DataFrame, number: int) -> None:
        """Write the micro-batch, then compact every batch range that it completes."""
        self._record_batch(batch, number)
        num_batches = _RECORDS_PER_FOLD
        while (number + 1) % num_batches == 0:
            if not self._record_of(number + 1 - num_batches, num_batches):
                self._fold(number + 1 - num_batches, num_batches)
            num_batches *= _RECORDS_PER_FOLD

    def _fold(self, first_batch: int, num_batches: int) -> None:
        """Compact a batch range into one output, keeping only the latest state per digest."""
        step = num_batches // _RECORDS_PER_FOLD
        input_dirs = [
            self._record_of(start, step)
            for start in range(first_batch, first_batch + num_batches, step)
        ]
        entries, state, collisions = self._recorded(input_dirs)
        changes = entries.unionByName(
            state.select("digest", "group.*"), allowMissingColumns=True
        )
        attempt_dir = self._attempt(first_batch, num_batches, uuid.uuid4().hex)
        changes.write.parquet(f"{attempt_dir}/changes")
        collisions.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{attempt_dir}/collisions"
        )

    def _record_batch(self, batch: DataFrame, number: int) -> None:
        """Write a batch's entries and state updates, then hash collisions found by byte comparison."""
        if self._record_of(number, 1):
            # A replayed batch is already written, but must run again for its state to be committed.
            batch.write.format("noop").mode("append").save()
            return
        attempt_dir = self._attempt(number, 1, uuid.uuid4().hex)
        batch.write.parquet(f"{attempt_dir}/changes")
        changes = self.spark.read.schema(batch.schema).parquet(f"{attempt_dir}/changes")
        entries = changes.filter("document IS NOT NULL").select("digest", "document")
        originals = changes.filter("copies > 1").select("digest", "original")
        matches = entries.join(originals, "digest").withColumn(
            "locator", col("document.locator")
        )

        with filesystem.scratch_scope(self.spark, "byte-check"):
            matches = materialize(matches.filter("locator != original"), "hits")
            # distinct() compares duplicates within each task, so only one copy per task is shuffled.
            distinct_texts = self._fetch(matches).select("text").distinct()
            colliding_digests = (
                distinct_texts.groupBy(self._digest(col("text")))
                .count()
                .filter("count > 1")
            )
            candidates = matches.join(
                materialize(colliding_digests, "shared"), "digest", "semi"
            )
            texts = materialize(self._fetch(candidates), "texts")
            original_texts = texts.toDF("original", "known")
            text_pairs = candidates.join(texts, "locator").join(
                original_texts, "original"
            )
            collisions = text_pairs.filter("text != known").select(
                "digest", "document", "text"
            )
            collisions.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
                f"{attempt_dir}/collisions"
            )

    def _digest(self, text: Column) -> Column:
        return substring(unhex(sha2(text, 256)), 1, self.digest_bytes).alias("digest")

    def _fetch(self, matches: DataFrame) -> DataFrame:
        """Return ``locator`` and normalized ``text`` for at least the matches and their originals.

        Each locator batch is broadcast to a scan of its own files, so no other text is shuffled.
        """
        documents = self.spark.read.schema(_DOCUMENTS_DDL).parquet(self.source)

        def fetch_batch(files: list[str], locators: DataFrame) -> DataFrame:
            hashes = broadcast(locators.select(xxhash64("locator").alias("wanted")))
            file_rows = documents.filter(col("_metadata.file_path").isin(files))
            file_rows = file_rows.select(_build_locator(), "text")
            return file_rows.join(hashes, xxhash64("locator") == col("wanted"), "semi")

        locators = matches.select(
            explode(array("locator", "original")).alias("locator")
        ).distinct()
        fetched = union_all(
            fetch_batch(*batch) for batch in _iter_broadcast_batches(locators)
        )
        return fetched.select("locator", normalize_whitespace().alias("text"))

    def _attempt(self, first_batch: int, num_batches: int, name: str) -> str:
        return f"{self.folder}/records/{num_batches}/{first_batch}/{name}"

    def _record_of(self, first_batch: int, num_batches: int) -> str | None:
        """Return the directory of the latest completed write attempt for a batch range, if any."""
        path = filesystem.get_latest_completed_dir(
            self.spark, self._attempt(first_batch, num_batches, "*/collisions")
        )
        return path and path.removesuffix("/collisions")

    def _history(self) -> list[str]:
        """Return the smallest set of output directories that covers every batch exactly once."""
        tier_dirs = filesystem.glob(self.spark, f"{self.folder}/records/*")
        output_dirs, first_batch = [], 0
        for num_batches in sorted(
            (int(path.rpartition("/")[2]) for path in tier_dirs), reverse=True
        ):
            while output_dir := self._record_of(first_batch, num_batches):
                output_dirs.append(output_dir)
                first_batch += num_batches
        return output_dirs

    def _recorded(
        self, output_dirs: list[str]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the entries, the latest state per digest (as ``group``) and the hash collisions."""

        def read_table(table: str, ddl: str) -> DataFrame:
            return self.spark.read.schema(ddl).parquet(
                *[f"{path}/{table}" for path in output_dirs]
            )

        changes = read_table("changes", _CHANGES_DDL)
        latest = F.max(struct("copies", "keeper"))
        entries = changes.filter("document IS NOT NULL").select("digest", "document")
        state = aggregate_for_skew_join(
            changes.filter("copies > 0"), ["digest"], group=latest
        )
        return entries, state, read_table("collisions", _COLLISIONS_DDL)

    @staticmethod
    def _part_collisions(grouped: DataFrame, collisions: DataFrame) -> DataFrame:
        """Regroup rows with colliding digests by text. A null text denotes the original text."""
        colliding_digests = collisions.select("digest").distinct()
        colliding_rows = grouped.drop("group").join(colliding_digests, "digest", "semi")
        variants = colliding_rows.join(
            collisions, ["digest", "document"], "left"
        ).select("digest", "document", struct("digest", "text").alias("variant"))
        group = struct(F.count("*").alias("copies"), F.min("document").alias("keeper"))
        regrouped = variants.join(
            aggregate_for_skew_join(variants, ["variant"], group=group), "variant"
        )
        return grouped.join(colliding_digests, "digest", "anti").unionByName(
            regrouped.drop("variant")
        )
