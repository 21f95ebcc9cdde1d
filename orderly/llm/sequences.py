"""Token ids as Arrow files of equal-length sequences, and reading them back.

Each file is in Arrow's random-access format.  A record batch holds up to ``BATCH``
sequences in two fixed-size-list columns, ``tokens`` and ``mask`` (false on padding), so
sequence k of a memory-mapped file is a plain slice of it.  Documents run on from one
sequence into the next; only a file's last sequence is padded.  A second, small file beside
it lists the documents in order with their lengths.

Files carry their documents in ascending order of id, and so do the files' numbers.  A task
that is repeated writes files with new names, and the returned list names only those of the
attempt that counted, so lost executors and speculative copies do no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from orderly.llm.offsets import with_base
from orderly.llm.tokens import encoder
from orderly.llm.words import in_pieces
from orderly.session import materialize, run_dir

#: Sequences in a record batch.
BATCH = 256
FILES = "part int, documents long, tokens long, sequence_file string, document_file string"


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


def write_sequences(docs: DataFrame, tokenizer: str, path: str | None = None, length: int = 1024, end_id: int = 0,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents and write them in ascending order of ``id``; return the list of files.

    ``path`` must be a new folder that all executors reach; by default it is one in the
    shared work folder.  A null or empty text is its end id alone; rows with a null id come
    first; repeated rows are written as often as they occur; an empty table gives no files.
    """
    path = path or run_dir(docs.sparkSession, "sequences")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = in_pieces(batches, "text")
        if (batch := next(batches, None)) is None:
            return
        task, encode = TaskContext.get(), encoder(tokenizer)
        kind = pa.uint16() if encode.tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        store, folder = storage(path)
        store.create_dir(folder, recursive=True)
        name = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}"
        columns = pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        index = pa.schema([("id", batch["id"].type), ("n_tokens", pa.int64())])
        rest, documents, tokens = b"", 0, 0

        def sequences(ids: bytes) -> pa.RecordBatch:
            real = len(ids) // 4
            full = np.zeros(-(-real // length) * length, kind.to_pandas_dtype())
            full[:real] = np.frombuffer(ids, "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(x, length) for x in (pa.array(full), pa.array(np.arange(len(full)) < real))], schema=columns)

        with (store.open_output_stream(f"{name}.arrow") as a, pa.ipc.new_file(a, columns) as out,
              store.open_output_stream(f"{name}.documents.arrow") as b, pa.ipc.new_file(b, index) as listed):
            while batch is not None:
                ids = [encode(t or "") + end for t in batch["text"].to_pylist()]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                listed.write_batch(pa.RecordBatch.from_arrays([batch["id"], pa.array(n)], schema=index))
                documents, tokens = documents + len(n), tokens + int(n.sum())
                rest, size = b"".join([rest, *ids]), 4 * length * BATCH
                for at in range(0, len(rest) - size + 1, size):
                    out.write_batch(sequences(rest[at : at + size]))
                rest, batch = rest[len(rest) // size * size :], next(batches, None)
            if rest:
                out.write_batch(sequences(rest))
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "documents": documents, "tokens": tokens,
                                           "sequence_file": f"{name}.arrow", "document_file": f"{name}.documents.arrow"}],
                                         pa.schema([("part", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()),
                                                    ("sequence_file", pa.string()), ("document_file", pa.string())]))

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return materialize(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, FILES), "sequence-files")


def read_documents(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Every document of the listed files, as the files hold it.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers, with the end id).
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, sequences = storage(row["sequence_file"])
                listed = storage(row["document_file"])[1]
                with store.open_input_file(sequences) as a, store.open_input_file(listed) as b:
                    tokens, documents = pa.ipc.open_file(a), pa.ipc.open_file(b)
                    rest, unread, at = b"", iter(range(tokens.num_record_batches)), row["base"]
                    for k in range(documents.num_record_batches):
                        part = documents.get_batch(k)
                        n = part["n_tokens"].to_numpy()
                        parts, have, need = [rest], len(rest), 4 * int(n.sum())
                        while have < need:
                            some = tokens.get_batch(next(unread))
                            real = some["mask"].flatten().to_numpy(zero_copy_only=False)
                            parts.append(some["tokens"].flatten().to_numpy()[real].astype("<u4").tobytes())
                            have += len(parts[-1])
                        ids, ends = b"".join(parts), np.cumsum(n)
                        rest = ids[need:]
                        cut = [ids[4 * (e - m) : 4 * e] for m, e in zip(n.tolist(), ends.tolist(), strict=True)]
                        yield pa.RecordBatch.from_arrays([part["id"], pa.array(at + ends - n), part["n_tokens"], pa.array(cut, pa.binary())],
                                                         ["doc_id", "start", "n_tokens", "ids"])
                        at += int(ends[-1])

    schema = StructType([StructField("doc_id", LongType()), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    schema["doc_id"].dataType = files.sparkSession.range(0).select(F.lit(None).cast(id_type)).schema[0].dataType
    placed = with_base(files, files, "part", "tokens").select("part", "base", "sequence_file", "document_file")
    return placed.repartition(max(1, files.count())).mapInArrow(run, schema)
