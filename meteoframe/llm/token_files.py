"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, in ascending order of ``doc_id`` and each closed by an end id, are cut into sequences
of one length. A file holds record batches of two fixed-size-list columns: ``ids``, in 16 bits each if the vocabulary
allows, and ``mask``, in one bit each (true for a token, false for padding at the end of a file). So sequence number k
lies at a computed place and its ids can be used from a memory map without copying. An index file beside it says
where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored
from meteoframe.llm.tokens import tokenizer_path, word_encoder
from meteoframe.sources.storage import run_folder

END_ID = 2
SEQUENCE_LENGTH = 2048
#: Sequences in a record batch, about 2 MB.
BATCH_SEQUENCES = 512
MANIFEST = "part int, file string, n_docs long, n_tokens long"


def _open(folder: str):
    """The file system of a folder's URI or local path, with memory maps where it has them, and the path in it."""
    from pyarrow import fs

    files, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(files, fs.LocalFileSystem) else files), path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Writes the files and returns their manifest: ``part`` (their order), ``file``, ``n_docs``, ``n_tokens``.

    ``folder`` is a URI or path on storage that all executors share. Each attempt at a task writes under a name of
    its own and only the attempts that count are in the manifest, so lost executors leave no wrong data. A null text
    counts as empty; rows with a null ``doc_id`` come first, repeated ones in order of their text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = word_encoder(tokenizer), f"tokens-{uuid.uuid4().hex}.arrow"
        files, path = _open(folder)
        files.create_dir(path, recursive=True)
        lists = lambda kind: pa.list_(kind, sequence_length)
        id_type = pa.uint16() if encoder.vocabulary_size <= 1 << 16 else pa.uint32()
        schema = pa.schema([("ids", lists(id_type)), ("mask", lists(pa.bool_()))])
        index = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        end, waiting, waiting_bytes, start, n_docs = END_ID.to_bytes(4, "little"), [], 0, 0, 0
        full = 4 * BATCH_SEQUENCES * sequence_length

        def batch_of(data: bytes) -> pa.RecordBatch:
            n = len(data) // 4
            ids = np.zeros(-(-n // sequence_length) * sequence_length, dtype=id_type.to_pandas_dtype())
            ids[:n] = np.frombuffer(data, dtype="<u4")
            mask = np.arange(len(ids)) < n
            arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), sequence_length) for x in (ids, mask)]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        with (
            files.open_output_stream(f"{path}/{name}") as sink,
            files.open_output_stream(f"{path}/{name}.index") as index_sink,
            pa.ipc.new_file(sink, schema) as data_file,
            pa.ipc.new_file(index_sink, index) as index_file,
        ):
            for batch in batches:
                texts = [ids + end for ids in encoder.encode(batch.column(1))]
                lengths = np.array([len(ids) // 4 for ids in texts], dtype=np.int64)
                starts = start + np.cumsum(lengths) - lengths
                index_file.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts), pa.array(lengths)], schema=index))
                start, n_docs = start + int(lengths.sum()), n_docs + len(texts)
                waiting += texts
                waiting_bytes += 4 * int(lengths.sum())
                if waiting_bytes >= full:
                    data = b"".join(waiting)
                    whole = len(data) // full * full
                    for at in range(0, whole, full):
                        data_file.write_batch(batch_of(data[at : at + full]))
                    waiting, waiting_bytes = [data[whole:]], len(data) - whole
            if waiting_bytes:
                data_file.write_batch(batch_of(b"".join(waiting)))
        if n_docs:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name], "n_docs": [n_docs], "n_tokens": [start],
            })

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


class TokenFile:
    """Random access to one file: its documents, and any slice of its ids."""

    def __init__(self, folder: str, name: str):
        files, path = _open(folder)
        self._batches = pa.ipc.open_file(files.open_input_file(f"{path}/{name}"))
        self.documents = pa.ipc.open_file(files.open_input_file(f"{path}/{name}.index")).read_all()
        self.sequence_length = self._batches.schema.field("ids").type.list_size
        self._last: tuple[int, np.ndarray | None] = -1, None

    def sequences(self, batch: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one record batch, as matrices of sequences; the ids share the file's memory."""
        ids, mask = (column.flatten() for column in self._batches.get_batch(batch).columns)
        found = ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)
        return tuple(values.reshape(-1, self.sequence_length) for values in found)

    def slice(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The ids from ``start``, in the pieces in which they lie in the file.

        The record batch read last is kept, as neighbouring documents mostly share it.
        """
        width = BATCH_SEQUENCES * self.sequence_length
        while length:
            if self._last[0] != (batch := start // width):
                column = self._batches.get_batch(batch).column(0)
                self._last = batch, column.flatten().to_numpy(zero_copy_only=True)
            ids = self._last[1][start % width :][:length]
            yield ids
            start, length = start + len(ids), length - len(ids)


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document as found in the files: ``doc_id``, ``start`` among all ids, ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                for part in file.documents.to_batches():
                    sums = []
                    for start, length in zip(part.column("start").to_pylist(), part.column("n_tokens").to_pylist()):
                        crc = 0
                        for ids in file.slice(start, length):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    starts = np.asarray(part.column("start")) + row["first"]
                    columns = [part.column("doc_id"), pa.array(starts), part.column("n_tokens"), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_in_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents to token files and returns where each lies and its checksum, read from the files."""
    folder = run_folder(spark, "token-files")
    manifest = write_token_files(corpus_table(spark, data_dir, "documents"), folder, tokenizer_path(tokenizer))
    return read_documents(manifest, folder)
