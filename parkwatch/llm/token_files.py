"""Token files: flat unsigned integers with 64-bit document offsets.

A folder of token files holds, for each part, three flat little-endian files:
``.ids`` (all token ids, as 16-bit integers when the vocabulary allows, else
32-bit), ``.offsets`` (64-bit, where each document starts in the part, and the
part's end) and ``.docs`` (64-bit document ids). Documents ascend by id through the
parts. ``index.json`` lists the parts with the prefix sum of their token
counts, which is the corpus position of a part's first token. Readers memory-map
the files.

The folder must be one that all executors reach: a mounted shared folder, or a
URI that Arrow's file systems open. A retried task writes new files; the index names
only those of the attempt that succeeded.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from parkwatch.llm.encoding import WordEncoder, in_blocks
from parkwatch.llm.tables import handing_back, slices

INDEX = "index.json"
NO_ID = -(1 << 63)
DOCS_AT_ONCE = 2_000
PARTS = "part int, file string, documents long, tokens long"
ENCODED = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _width(path: str, end_id: int) -> str:
    return "<u2" if max(WordEncoder(path, end_id).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> list[dict]:
    """Encode ``docs`` (doc_id, text) into token files in ``folder``; returns the index.

    Every document ends with ``end_id``. Null and empty texts hold that id
    alone; rows that repeat a doc_id stand side by side, ordered by text; rows without a
    doc_id come first. An empty table gives an index without parts.
    """
    dtype = _width(tokenizer_path, end_id)
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path, end_id)
        system, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        documents = tokens = 0
        with (system.open_output_stream(f"{root}/{name}.ids") as ids_out,
              system.open_output_stream(f"{root}/{name}.offsets") as offsets_out,
              system.open_output_stream(f"{root}/{name}.docs") as docs_out):
            for batch in (part for whole in batches for part in slices(whole, "text")):
                docs_out.write(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for _, texts in in_blocks(batch["text"].to_pylist()):
                    ids, bounds = encoder.encode(texts)
                    ids_out.write(ids.astype(dtype).tobytes())
                    offsets_out.write((bounds[:-1] + tokens).astype("<u8").tobytes())
                    documents += len(texts)
                    tokens += len(ids)
            offsets_out.write(np.array([tokens], dtype="<u8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents, "tokens": tokens}],
                                         schema=pa.schema([("part", pa.int32()), ("file", pa.string()),
                                                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = (docs.selectExpr("cast(doc_id as long) doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    index, first = [], 0
    for row in sorted(ordered.mapInArrow(handing_back(encode), PARTS).collect()):
        if row.documents:
            index.append({"file": row.file, "dtype": dtype, "documents": row.documents,
                          "tokens": row.tokens, "first_token": first})
            first += row.tokens
    with system.open_output_stream(f"{root}/{INDEX}") as out:
        out.write(json.dumps(index).encode())
    return index


def _mapped(system: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with system.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype=dtype)


def open_part(folder: str, part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of one part of the index, memory-mapped where the folder is mounted."""
    system, root = fs.FileSystem.from_uri(folder)
    base = f"{root}/{part['file']}"
    return (_mapped(system, f"{base}.ids", part["dtype"]), _mapped(system, f"{base}.offsets", "<u8"),
            _mapped(system, f"{base}.docs", "<i8"))


def read_index(folder: str) -> list[dict]:
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/{INDEX}") as source:
        return json.loads(source.read())


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the token files of ``folder``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the
    end id, ``ids_crc32`` is the checksum of its ids as 32-bit integers.
    """
    index = read_index(folder)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                part = index[number]
                ids, offsets, doc_ids = open_part(folder, part)
                bounds = offsets.astype(np.int64)
                for i in range(0, len(doc_ids), DOCS_AT_ONCE):
                    block = bounds[i:i + DOCS_AT_ONCE + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(block, block[1:], strict=False)]
                    names = doc_ids[i:i + DOCS_AT_ONCE]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array(block[:-1] + part["first_token"]),
                         pa.array(np.diff(block)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(index), 1, max(1, len(index))).mapInArrow(rows, ENCODED)
