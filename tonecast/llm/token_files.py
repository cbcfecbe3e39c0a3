"""Token ids in compressed binary files that open at any document.

Documents are sorted by id over the files. A file is a run of independent
Zstandard frames, one per document, holding the ids as little-endian unsigned
32-bit integers, and ends with a seek table: per document its id, number of
tokens, compressed size and checksum. A reader takes the table from the file's end
and decompresses only the frames it wants.

The files are written through Spark's text writer, so they reach any store that
Spark writes to and appear only when their task commits. That writer ends every
record with a newline; each record therefore closes with the header of a one-byte
skippable frame, which the newline fills. Any Zstandard decoder can read a file
from end to end.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonecast.storage import materialize, run_folder

END_OF_DOCUMENT = 1
VOCABULARY_FILE = "word_bpe_49k.json"

SKIPPABLE = b"\x50\x2a\x4d\x18"  # magic number of a skippable frame
NEWLINE_FRAME = SKIPPABLE + struct.pack("<I", 1)
MAGIC = b"TOKSEEK1"
FOOTER = np.dtype([("documents", "<u8"), ("magic", "S8")])  # followed by the writer's newline
ENTRY = np.dtype([("has_id", "<u1"), ("doc_id", "<i8"), ("n_tokens", "<u8"), ("size", "<u8"), ("crc32", "<u4")])
COMPRESSION_LEVEL = 3

# Encoded words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
CHARACTERS_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 20_000  # new ones; the tokenizer takes over a hundred bytes for each of their letters
SEPARATOR = "\x01"  # always a token of its own between spaces


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Valid for vocabularies whose tokens never span white space. Only ASCII white
    space separates words here; the tokenizer itself handles all other kinds. Sent
    as a broadcast variable, it keeps the words it knows between a worker's tasks, as
    one Arrow array with all their ids in another, which takes a few dozen bytes a word.
    """

    def __init__(self, vocabulary: str):
        self._vocabulary = vocabulary
        self._tokenizer = None

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, end mark included."""
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._vocabulary)
            self._separator_id = self._alone(SEPARATOR)[0]
            self._forget()
        first, size = 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHARACTERS_AT_ONCE or last == len(texts):
                yield from self._encode_together(texts[first:last])
                first, size = last, 0

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        split = pc.ascii_split_whitespace(pa.array([text.encode("utf-8", "replace") for text in texts], pa.binary()).cast(pa.string()))
        coded = split.flatten().dictionary_encode()
        places, words = self._places(coded.dictionary), coded.indices.to_numpy()
        starts, sizes = self._starts[places][words], np.diff(self._starts)[places][words]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        bounds = np.concatenate([[0], ends])[split.offsets.to_numpy()].tolist()
        end = struct.pack("<I", END_OF_DOCUMENT)
        for start, stop in zip(bounds, bounds[1:]):
            yield ids[start:stop].tobytes() + end

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the known words hold each of ``words``; new ones are added."""
        found = pc.index_in(words, self._words)
        if len(self._words) + found.null_count > REMEMBERED_WORDS:
            self._forget()
            found = pc.index_in(words, self._words)
        new = words.filter(found.is_null())
        if len(new):
            parts = [self._encode_words(new[k:k + WORDS_AT_ONCE].to_pylist()) for k in range(0, len(new), WORDS_AT_ONCE)]
            sizes = np.concatenate([sizes for _, sizes in parts])
            self._words = pa.concat_arrays([self._words, new])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, *[ids for ids, _ in parts]])
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self._words) - len(new), len(self._words))
        return places

    def _forget(self) -> None:
        self._words, self._starts, self._ids = pa.array([], pa.string()), np.zeros(1, np.int64), np.zeros(0, "<u4")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array, and how many each has; encoded together with a separator between them."""
        if any(SEPARATOR in word for word in words):
            ids = [self._alone(word) for word in words]
            return np.concatenate(ids), np.array([len(of_word) for of_word in ids])
        joined = f" {SEPARATOR} ".join([*words, ""])
        ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        separators = ids == self._separator_id
        return ids[~separators], np.diff(np.flatnonzero(separators), prepend=-1) - 1

    def _alone(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def seek_table(entries: np.ndarray) -> bytes:
    """The closing record of a file, without the newline that the writer adds."""
    payload = entries.tobytes() + np.array([(len(entries), MAGIC)], FOOTER).tobytes()
    return SKIPPABLE + struct.pack("<I", len(payload) + 1) + payload


def read_seek_table(content: bytes) -> np.ndarray:
    """The entries of a file's seek table."""
    end = len(content) - 1 - FOOTER.itemsize
    count, magic = np.frombuffer(content, FOOTER, 1, end)[0]
    if magic != MAGIC:
        raise ValueError("not a token file")
    start = end - int(count) * ENTRY.itemsize
    return np.frombuffer(content, ENTRY, int(count), start)


def read_tokens(content: bytes, table: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(row of the table, ids) for the documents at the rows ``wanted``; checks each frame."""
    starts = np.concatenate([[0], np.cumsum(table["size"].astype(np.int64) + len(NEWLINE_FRAME) + 1)])
    decompressor = zstandard.ZstdDecompressor()
    for row in wanted:
        entry = table[row]
        frame = content[starts[row]:starts[row] + int(entry["size"])]
        ids = decompressor.decompress(frame, max_output_size=4 * int(entry["n_tokens"]))
        if zlib.crc32(ids) != entry["crc32"]:
            raise ValueError(f"damaged frame of document {entry['doc_id']}")
        yield int(row), np.frombuffer(ids, "<u4")


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Writes the token ids of ``docs`` (``doc_id``, ``text``) to a new folder ``path``.

    ``vocabulary`` is the JSON of a tokenizer whose tokens never span white space.
    Each file holds a range of ids in ascending order, as many files as the session
    has shuffle partitions. A null text is an empty one; rows that repeat an id are
    all written, in order of their text; rows without an id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocabulary))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, write_checksum=True)
        entries = []
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                frame = compressor.compress(ids)
                entries.append((doc_id is not None, doc_id or 0, len(ids) // 4, len(frame), zlib.crc32(ids)))
                rows.append(frame + NEWLINE_FRAME)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["frame"])
        if entries:
            yield pa.RecordBatch.from_arrays([pa.array([seek_table(np.array(entries, ENTRY))], pa.binary())], ["frame"])

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select(
        "path", "content")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``tokens`` of the requested documents; only their frames are decompressed."""

    def requested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                table = read_seek_table(content)
                rows = np.flatnonzero(np.isin(table["doc_id"], doc_ids) & (table["has_id"] == 1))
                found = [(int(table["doc_id"][row]), ids.astype(np.int64)) for row, ids in read_tokens(content, table, rows)]
                yield pd.DataFrame(found, columns=["doc_id", "tokens"])

    return _files(spark, path).mapInPandas(requested, "doc_id long, tokens array<long>")


def summarize_token_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Reads every frame of the files under ``path`` back: one row per document.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids_crc32``. ``folder`` is a new folder in shared storage.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                table = read_seek_table(content)
                lengths = np.zeros(len(table), np.int64)
                sums = np.zeros(len(table), np.int64)
                for row, ids in read_tokens(content, table, np.arange(len(table))):
                    lengths[row], sums[row] = len(ids), zlib.crc32(ids.tobytes())
                doc_ids = pd.Series(table["doc_id"].astype(np.int64), dtype="Int64").mask(table["has_id"] == 0)
                yield pd.DataFrame({
                    "path": pd.Series([name] * len(table), dtype=object), "doc_id": doc_ids, "before": np.cumsum(lengths) - lengths,
                    "n_tokens": lengths, "ids_crc32": sums})

    read_back = materialize(
        _files(spark, path).mapInPandas(summarize, "path string, doc_id long, before long, n_tokens long, ids_crc32 long"),
        f"{folder}/read_back")
    # One row per file; part numbers follow the order of the ids.
    totals = read_back.groupBy("path").agg(F.sum("n_tokens").alias("tokens"))
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = F.coalesce(F.sum("tokens").over(
        Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return read_back.join(totals.select("path", earlier.alias("earlier")), "path").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def load_vocabulary(tokenizers: str | None = None) -> str:
    """The tokenizer's JSON from the folder ``tokenizers`` (default: ``TOKENIZER_DIR``), read where the job starts."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files and returns what a reader finds in them."""
    spark = docs.sparkSession
    folder = run_folder(spark, "tokens")
    write_token_files(docs, f"{folder}/files", load_vocabulary(tokenizers))
    return summarize_token_files(spark, f"{folder}/files", folder)


def write_as_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Writes ``docs`` as token files; returns each document's place, length and checksum in them."""
    return tokenize_documents(docs)


def write_documents_as_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document's token ids in the written files."""
    return tokenize_documents(spark.read.parquet(f"{tables}/documents.parquet"))
