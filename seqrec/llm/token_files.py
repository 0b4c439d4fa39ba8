"""Token ids in Parquet: encode documents, write them in a given order, read any part back.

Each document is one row: its id, how many ids it has, and the ids themselves as
a list column. The few distinct ids of a vocabulary suit dictionary pages (about
two bytes an id before compression); row groups and pages are kept small and
carry statistics, so that a reader fetches single documents, or only lengths,
without touching the other ids.

Encoding reuses work: a text is cut at single spaces and line ends, where the
byte-level vocabulary never merges, and every distinct piece is encoded once per
Python worker. The result equals encoding the whole text.

Defined results for odd input: a null or empty text is the end id alone; rows
that share a doc_id each keep their own row; a null doc_id sorts first; an
empty table gives an empty file set; extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.llm import words
from seqrec.session import fresh_folder

#: The id appended to each document.
END_ID = 0
#: Distinct pieces that one Python worker remembers before it starts afresh.
KNOWN_PIECES = 3_000_000

#: Parquet layout: bytes of a row group, and most bytes and rows of a page.
LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}

ENCODED = "doc_id long, n_tokens long, ids array<int>"


class PieceEncoder:
    """Encodes whole columns with a byte-level tokenizer file, one distinct piece at a time."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # ids whose text starts with a space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)   # sorted hashes
        self.place = np.empty(0, np.int64)    # where each piece's ids start
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _learn(self, block: words.Block, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = block.data.tobytes()
        # pieces of one space and plain characters are encoded many at a time: each
        # then starts at the next id that holds a space
        odd = np.concatenate([[0], np.cumsum(_WIDE[block.data])])
        plain = (block.data[starts] == 0x20) & (ends - starts > 1) & (odd[ends] - odd[np.minimum(starts + 1, ends)] == 0)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        texts = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        n = int(plain.sum())
        joined = [b"".join(texts[i:min(i + 1000, n)]).decode() for i in range(0, n, 1000)]
        many = self._ids(joined)
        first = np.flatnonzero(self.spaced[many])
        alone = self.tokenizer.encode_batch_fast([t.decode() for t in texts[n:]], add_special_tokens=False)
        alone = [e.ids for e in alone]
        length = np.concatenate([np.diff(np.append(first, len(many))), np.fromiter(map(len, alone), np.int64, len(alone))])
        place = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, many, *(np.array(ids, np.int32) for ids in alone)])
        known = np.concatenate([self.known, hashes[order]])
        rank = np.argsort(known, kind="stable")
        self.known = known[rank]
        self.place = np.concatenate([self.place, place])[rank]
        self.length = np.concatenate([self.length, length])[rank]

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in found)])

    def _find(self, hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Where each hash stands among the known ones; looked up in rising order, which is several times faster."""
        at = np.empty(len(hashes), np.int64)
        at[order] = np.searchsorted(self.known, hashes[order])
        return at

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of rows: the first row, the number of ids of each row, and all their ids."""
        for block in words.blocks(column, classes=None):
            starts, ends, bounds = pieces(block)
            which, distinct = pd.factorize(words.span_hashes(block.data, starts, ends))
            first = np.empty(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            if len(self.known) + len(distinct) > KNOWN_PIECES:
                self._forget()
            order = np.argsort(distinct)
            at = self._find(distinct, order)
            new = at == len(self.known)
            new[~new] = self.known[at[~new]] != distinct[~new]
            if new.any():
                self._learn(block, starts[first[new]], ends[first[new]], distinct[new])
                at = self._find(distinct, order)
            length, place = self.length[at][which], self.place[at][which]
            total = np.concatenate([[0], np.cumsum(length)])
            ids = self.ids[np.repeat(place - total[:-1], length) + np.arange(total[-1])]
            yield block.first, np.diff(total[bounds]), ids


#: Bytes that are white space or may start a wide space.
_WIDE = np.zeros(256, bool)
_WIDE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[[i for i in range(128) if chr(i).isalnum()]] = True
_MARK = np.zeros(256, bool)
_MARK[[i for i in range(0x21, 0x7F) if not chr(i).isalnum() and chr(i) != "|"]] = True


def pieces(block: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that a byte-level tokenizer encodes on their own, and each row's bounds among them.

    A piece ends before a single space and on both sides of a single line end,
    where visible characters stand on either side, and between a letter or digit
    and a mark. Next to a character that might be a wide space nothing is cut,
    nor before ``|``, which stands inside the special tokens' names.
    """
    data, n = block.data, len(block.data)
    if not n:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(block.rows + 1, np.int64)
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at > 2) & (at < n - 1)]
    before, two_before, after = data[at - 1], data[at - 2], data[at + 1]
    calm = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (two_before >= 0xC3) & (two_before <= 0xDF))
    calm &= (after > 0x20) & ~np.isin(after, np.array([0x7F, 0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
    # a row's first character has nothing before it, its last nothing behind it
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    calm &= ~edge[at] & ~edge[at + 1]
    at = at[calm]
    cut = np.zeros(n + 1, bool)
    cut[at] = True
    cut[at[data[at] == 0x0A] + 1] = True
    cut[1:n] |= _MARK[data[1:]] & _PLAIN[data[:-1]]
    cut[block.offsets] = True
    cut[n] = True
    starts = np.flatnonzero(cut)
    return starts[:-1], starts[1:], np.searchsorted(starts[:-1], block.offsets)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """One row per document, in the given order: doc_id, n_tokens and ids with the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for first, sizes, ids in encoder.encode(batch.column(1)):
                stops = np.cumsum(sizes)
                ids = np.insert(ids, stops, end_id).astype(np.int32, copy=False)
                offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
                yield pa.record_batch([
                    batch.column(0).slice(first, len(sizes)),
                    pa.array(sizes + 1),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                ], names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, out: str, tokenizer_path: str, end_id: int = END_ID,
                      order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode ``docs`` and write them to ``out`` in ascending order of some columns, replacing what is there."""
    keys = [f"_order{n}" for n in range(len(order))]
    ordered = docs.select("doc_id", "text", *(F.col(c).alias(k) for c, k in zip(order, keys)))
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
    encode_documents(ordered, tokenizer_path, end_id).write.mode("overwrite").options(**LAYOUT).parquet(out)


def read_tokens(spark: SparkSession, out: str) -> DataFrame:
    """The stored rows; selecting or filtering columns reads only their pages."""
    return spark.read.schema(ENCODED).parquet(out)


def checksums(spark: SparkSession, out: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it. Positions add up within
    each file, and over one row per file for the files before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(values, "<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(sums, pa.int64())],
                names=["doc_id", "file", "place", "n_tokens", "ids_crc32"])

    stored = read_tokens(spark, out).select(
        "doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"), "ids")
    rows = stored.mapInArrow(run, "doc_id long, file string, place long, n_tokens long, ids_crc32 long")
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = read_tokens(spark, out).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_index(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                     out: str | None = None, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` as token files in ``order`` and return what the files hold, per document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = out or fresh_folder(spark, "token-files")
    write_token_files(docs, out, path, order=order)
    return checksums(spark, out)


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files over all documents, read back."""
    return token_file_index(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
