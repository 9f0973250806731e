"""Token files: every document's ids compressed on its own with a dictionary that all share.

A token file is a Parquet file of packs. A pack holds some hundred documents in
order: their ids, an index of where each one's compressed ids begin in ``data``,
how many tokens each has, and the hash of the dictionary they need. Reading one
short document takes its pack and decompresses that document alone. The
dictionary lies beside the packs, and ``parts`` has the tokens of each file, from
which positions in the whole sequence follow.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from logweave.llm.byte_bpe import read_description
from logweave.llm.hashed_features import hash_sample
from logweave.llm.pieces import forget_pieces, shared_table, with_joined_values
from logweave.llm.storage import stored
from logweave.session import scratch_dir

DICTIONARY_BYTES, DICTIONARY_ROWS = 64 << 10, 1_000
#: Of a sampled document, the dictionary learns from so many pieces of so many bytes, spread over all its ids.
SAMPLE_PIECES, SAMPLE_BYTES = 4, 1 << 10
PACK_ROWS, PACK_BYTES = 512, 1 << 20
LEVEL = 3
PACKS = "part int, first_id {id}, docs array<{id}>, begins array<bigint>, tokens array<bigint>, before bigint, dictionary string, data binary"


class LibraryEncoder:
    """Encodes pieces of text with the tokenizers library, many to a call."""

    def __init__(self, description: str, number: str):
        self.number = number
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and threads of its own would each keep memory
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = range(self.tokenizer.get_vocab_size())
        #: Tokens that begin with a space, which starts a piece.
        self.starts = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in ids], bool)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian numbers.

        Pieces with one space, at their start, are encoded in rows of 256 and
        told apart by the tokens that begin with a space; others go alone.
        """
        plain = [i for i, p in enumerate(pieces) if len(p) > 1 and p[0] == " " and p.count(" ") == 1]
        found: list[bytes] = [b""] * len(pieces)
        rows = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        for top in range(0, len(rows), 16):
            texts = ["".join([pieces[i] for i in row]) for row in rows[top:top + 16]]
            for row, encoding in zip(rows[top:top + 16], self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                ids = np.array(encoding.ids, self.number)
                data, begins = ids.tobytes(), (np.flatnonzero(self.starts[ids]) * ids.itemsize).tolist()
                for i, start, end in zip(row, begins, [*begins[1:], len(data)], strict=True):
                    found[i] = data[start:end]
        rest = sorted(set(range(len(pieces))) - set(plain))
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            found[i] = np.array(encoding.ids, self.number).tobytes()
        return found


def wide_encoder(description: str) -> Callable[[list[str]], list[bytes]]:
    return LibraryEncoder(description, "<u4").encode_pieces


def narrow_encoder(description: str) -> Callable[[list[str]], list[bytes]]:
    return LibraryEncoder(description, "<u2").encode_pieces


def spread_sample(ids: bytes) -> bytes:
    """All ids of a short document, or pieces from its beginning to its end."""
    if len(ids) <= SAMPLE_PIECES * SAMPLE_BYTES:
        return ids
    starts = np.linspace(0, len(ids) - SAMPLE_BYTES, SAMPLE_PIECES).astype(int) // 4 * 4
    return b"".join(ids[s:s + SAMPLE_BYTES] for s in starts)


def widen(data: bytes, width: int) -> bytes:
    return data if width == 4 else np.frombuffer(data, "<u2").astype("<u4").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary from serialized ids; empty if they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Encode every whole text (doc_id, text) and write token files under ``path``, a new folder on shared storage.

    Documents are in order of doc_id, null first, each followed by ``end_id`` if
    given. Null and empty texts have no ids of their own. Documents with equal
    doc_id are kept, in any order. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    description = spark.sparkContext.broadcast(read_description(spark, tokenizer_file))
    width = 2 if Tokenizer.from_str(description.value).get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else 4
    end = b"" if end_id is None else end_id.to_bytes(width, "little")
    encoder = narrow_encoder if width == 2 else wide_encoder
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
        for rows, ids in with_joined_values(batches, shared_table(encoder, description.value)):
            yield rows, [i + end for i in ids]

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in encoded(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(map(spread_sample, ids), pa.binary())], ["doc_id", "ids"])

    sample = hash_sample(docs.select("doc_id", "text"), DICTIONARY_ROWS).limit(DICTIONARY_ROWS)
    rows = sample.mapInArrow(serialize, f"doc_id {kind}, ids binary").collect()
    dictionary = train_dictionary(sorted(bytes(r.ids) for r in rows))
    shared = spark.sparkContext.broadcast(dictionary)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        for rows, ids in encoded(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(i) // width for i in ids], pa.int64()), pa.array(map(compressor.compress, ids), pa.binary())],
                ["doc_id", "tokens", "frame"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        part, before, held = None, 0, []

        def packed() -> pa.RecordBatch:
            nonlocal before, held
            ids, tokens, frames = zip(*held, strict=True)
            row = {"part": part, "first_id": ids[0], "docs": ids, "begins": np.cumsum([0, *map(len, frames)]).tolist(), "tokens": tokens,
                   "before": before, "dictionary": dictionary_hash(shared.value), "data": b"".join(frames)}
            before, held = before + sum(tokens), []
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        size = 0
        for batch in batches:
            for number, *document in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "tokens", "frame")), strict=True):
                part, size = number, size + len(document[2])
                held.append(document)
                if len(held) >= PACK_ROWS or size >= PACK_BYTES:
                    yield packed()
                    size = 0
        if held:
            yield packed()

    frames = stored(docs.select("doc_id", "text").mapInArrow(compress, f"doc_id {kind}, tokens long, frame binary"), "token-frames")
    schema = PACKS.format(id=kind)
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    ordered = (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
               .select("part", "doc_id", "tokens", "frame"))
    ordered.mapInArrow(pack, schema).write.option("compression", "uncompressed").parquet(f"{path}/packs")
    packs = spark.read.parquet(f"{path}/packs")
    sums = packs.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("tokens"))
    sums.coalesce(1).write.parquet(f"{path}/parts")
    spark.createDataFrame([(dictionary_hash(dictionary), width, bytearray(dictionary))], "hash string, width int, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")


class FrameReader:
    """Decompresses documents of packs, after checking that the dictionary is theirs."""

    def __init__(self, dictionary: bytes, width: int):
        self.width, self.hash = width, dictionary_hash(dictionary)
        self.zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, pack: dict, row: int) -> bytes:
        if pack["dictionary"] != self.hash:
            raise ValueError("these documents were compressed with another dictionary")
        frame = pack["data"][pack["begins"][row]:pack["begins"][row + 1]]
        return widen(self.zstd.decompress(frame), self.width)


def open_reader(spark: SparkSession, path: str) -> FrameReader:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return FrameReader(bytes(row.dictionary), row.width)


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from its pack alone; None if there is none."""
    pack = spark.read.parquet(f"{path}/packs").filter(F.array_contains("docs", doc_id)).first()
    if pack is None:
        return None
    return np.frombuffer(open_reader(spark, path).ids(pack.asDict(), pack.docs.index(doc_id)), "<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of token files: doc_id, start (tokens of all documents before), n_tokens and ids (little-endian 32-bit)."""
    reader = spark.sparkContext.broadcast(spark.read.parquet(f"{path}/dictionary").first().asDict())
    packs = spark.read.parquet(f"{path}/packs")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = spark.read.parquet(f"{path}/parts").select("part", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("ahead"))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        frames = FrameReader(bytes(reader.value["dictionary"]), reader.value["width"])
        for batch in batches:
            for row in range(batch.num_rows):
                pack = batch.slice(row, 1).to_pylist()[0]
                begins = np.cumsum([pack["before"], *pack["tokens"]])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("docs")[row].values, pa.array(np.full(len(begins), pack["part"], np.int32)), pa.array(begins), pa.array(pack["tokens"], pa.int64()),
                     pa.array([frames.ids(pack, i) for i in range(len(begins))], pa.binary())],
                    ["doc_id", "part", "begin", "n_tokens", "ids"])

    kind = packs.schema["first_id"].dataType.simpleString()
    documents = packs.mapInArrow(unpack, f"doc_id {kind}, part int, begin bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(starts), "part").select("doc_id", (F.col("ahead") + F.col("begin")).alias("start"), "n_tokens", "ids")


def through_token_files(docs: DataFrame, tokenizer_file: str, end_id: int | None = None) -> DataFrame:
    """Write ``docs`` as token files under the shared checkpoint folder and read them back."""
    path = scratch_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession, path)

