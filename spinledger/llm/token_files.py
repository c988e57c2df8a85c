"""Write and read a corpus as binary files of token ids in `doc_id` order.

A store is a folder containing `manifest.json` and `frames/`, with one or more files per `doc_id`
range partition. A file is a sequence of little-endian frames, each holding whole documents:

    "PFR1", partition u32, token offset in the partition u64, documents u32, blocks u32, bytes u32
    doc_id i64 and token count u32 of each document
    start offset u32 of each block
    the blocks (see `pfor`), then a line feed

The manifest lists each partition's token offset and is written last. Spark's text writer stores
the frames byte for byte and appends the line feed. The files therefore use Spark's normal commit
protocol: they are committed exactly once, on any file system, even if executors are lost.
"""

import codecs
import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spinledger.llm import corpus, pfor, word_encoder
from spinledger.llm.batches import Batches, map_batches, split_batches
from spinledger.llm.vocabulary import BYTE_TO_UNICODE, Vocabulary, read_definition
from spinledger.llm.word_encoder import WordEncoder
from spinledger.session import write_with_metrics
from spinledger.sources.folder import Folder

MANIFEST = "manifest.json"

# A frame covers about a megabyte of text, and readers load a whole file into memory.
FRAMES_PER_FILE = 32

_MAGIC = b"PFR1"
_HEADER = struct.Struct("<4sIQIII")
_DOCUMENT_DTYPE = np.dtype([("doc_key", "<i8"), ("n_tokens", "<u4")])


@dataclass(frozen=True)
class Frame:
    """PFOR-encoded token ids for a batch of consecutive documents."""

    part: int
    ids_before: int
    documents: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the frame, without the trailing line feed."""
        arrays = self.documents, self.block_starts.astype("<u4"), self.blocks
        header = _HEADER.pack(_MAGIC, self.part, self.ids_before, *map(len, arrays))
        return b"".join([header, *(array.tobytes() for array in arrays)])

    @classmethod
    def parse_all(cls, content: bytes) -> Iterator["Frame"]:
        """Yield a file's frames. Raises `ValueError` for an unknown format or truncated file."""
        position = 0
        while position < len(content):
            header = content[position : position + _HEADER.size]
            if not header.startswith(_MAGIC) or len(header) < _HEADER.size:
                raise ValueError(f"No frame starts at byte {position}.")
            _, partition_id, token_offset, *counts = _HEADER.unpack(header)
            position += _HEADER.size
            arrays = []
            for dtype, count in zip((_DOCUMENT_DTYPE, "<u4", "u1"), counts):
                arrays.append(np.frombuffer(content, dtype, count, position))
                position += arrays[-1].nbytes
            position += 1
            yield cls(partition_id, token_offset, *arrays)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [start, end), decoding only the blocks that contain them."""
        first_block, block_offset = divmod(start, pfor.BLOCK_SIZE)
        starts = self.block_starts[first_block : -(-end // pfor.BLOCK_SIZE)]
        return pfor.decode(self.blocks, starts)[
            block_offset : block_offset + end - start
        ]


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    percentile: float = pfor.PERCENTILE,
    frames_per_file: int = FRAMES_PER_FILE,
) -> None:
    """Encode each text with the `tokenizers` library, append `end_id`, and write to `path`.

    `path` must not already contain a store. A null or empty text encodes to just `end_id`. Rows
    with duplicate ids are all written, in deterministic order, and null ids come last. Texts are
    shuffled once.
    """
    spark = docs.sparkSession
    encoder = _broadcast_library_encoder(
        spark.sparkContext, read_definition(tokenizer_path)
    )

    def encode_frames(batches: Batches) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        n_tokens = 0
        for chunk in split_batches(batches):
            encoded = encoder.value.encode(chunk["data"].to_pylist())
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            columns = [
                chunk["doc_key"].to_numpy(),
                encoded.value_lengths().to_numpy() + 1,
            ]
            blocks, starts = pfor.encode(ids, percentile)
            frame = Frame(
                partition_id,
                n_tokens,
                np.rec.fromarrays(columns, _DOCUMENT_DTYPE),
                starts,
                blocks,
            )
            yield [[frame.to_bytes()], [None]]
            n_tokens += len(ids)
        yield [[None], [[partition_id, n_tokens]]]

    def write_frames(rows: DataFrame) -> None:
        frames = rows.filter("frame IS NOT NULL").select(F.col("frame").cast("string"))
        writer = frames.write.option("maxRecordsPerFile", frames_per_file)
        writer.text(f"{path}/frames", compression="none", lineSep="\n")

    ordered = (
        docs.select(*corpus.key(), word_encoder.valid_text_bytes())
        .repartitionByRange(*corpus.KEY_COLUMNS)
        .sortWithinPartitions(corpus.KEY_COLUMNS)
    )
    # Each task emits a final row with its partition's token count, used to build the manifest.
    frame_rows = map_batches(ordered, encode_frames, "frame binary, total array<long>")
    _, metrics = write_with_metrics(
        write_frames, frame_rows, totals=F.collect_set("total")
    )
    token_counts = dict(sorted(metrics["totals"]))
    starts = list(accumulate(token_counts.values(), initial=0))
    manifest = {
        "end_id": end_id,
        "n_tokens": starts[-1],
        "part_starts": list(zip(token_counts, starts)),
    }
    Folder(spark, path).create(MANIFEST, json.dumps(manifest).encode())


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    With `packed`, the ids are little-endian 32-bit integers in a binary value, not an array.
    """
    partition_offsets = dict(
        json.loads(Folder(spark, path).read(MANIFEST))["part_starts"]
    )

    def decode_documents(batches: Batches) -> Iterator[list]:
        files = (content.as_py() for batch in batches for content in batch["content"])
        for frame in (frame for content in files for frame in Frame.parse_all(content)):
            token_counts = frame.documents["n_tokens"].astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(token_counts)])
            ids = pa.ListArray.from_arrays(
                offsets, frame.ids(0, offsets[-1]).view("<i4")
            )
            starts = partition_offsets[frame.part] + frame.ids_before + offsets[:-1]
            keys = frame.documents["doc_key"].copy()
            yield [
                keys,
                starts,
                token_counts,
                word_encoder.pack_token_ids(ids) if packed else ids,
            ]

    ids_type = "binary" if packed else "array<int>"
    files = spark.read.format("binaryFile").load(f"{path}/frames").select("content")
    return map_batches(
        files,
        decode_documents,
        f"doc_key long, start long, n_tokens long, token_ids {ids_type}",
    ).select(corpus.doc_id_from_key(), "start", "n_tokens", "token_ids")


class _LibraryEncoder(WordEncoder):
    """Word encoder that calls the `tokenizers` library when a word is not in the worker's cache."""

    def __init__(self, definition: str):
        super().__init__(Vocabulary.parse(definition).added)
        self._model = Tokenizer.from_str(definition).model

    def encode_word(self, word: bytes) -> list[int]:
        unicode_word, _ = codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)
        return [token.id for token in self._model.tokenize(unicode_word)]


@lru_cache(maxsize=2)
def _broadcast_library_encoder(context: SparkContext, definition: str) -> Broadcast:
    return context.broadcast(_LibraryEncoder(definition))
