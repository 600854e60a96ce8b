"""Write and read a corpus as binary files of token ids.

    <path>/ids-5d41402abc4b/part-00007-<attempt>.s8b    one file per doc_id range
    <path>/frames/...                                   the committed index, one row per frame

A file is a sequence of frames, each holding whole documents and about a million ids. A frame consists
of the magic bytes "S8B1", a CRC-32 of the rest, each section's length as a 64-bit integer, and the
sections in `SECTION_DTYPES`, all little-endian. Each task attempt writes to a unique file name and
readers see only indexed files, so failed or retried tasks cannot corrupt the output. Tasks access the
folder through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rackrank.errors import InputError
from rackrank.llm import simple8b
from rackrank.llm.arrays import to_binary
from rackrank.llm.frames import DOC_KEY, select_keyed_texts
from rackrank.llm.tasks import iter_text_slices
from rackrank.llm.tokenization import TOKENIZER_SLICE_BYTES, Vocabulary
from rackrank.llm.workspace import CheckpointWorkspace
from rackrank.operators.distribution import get_parallelism, with_running_totals
from rackrank.sources.files import ManagedFolder
from rackrank.sources.shipping import ship_package
from rackrank.sources.store import Store

MAGIC = b"S8B1"
FRAME_INDEX = "frames"
SECTION_DTYPES = {
    "doc_ids": "<i8",
    "doc_offsets": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "dictionary": "<u4",
    "escapes": "<u4",
    "null_ids": "?",
}
FRAME_SCHEMA = "part long, file string, position long, n_bytes long, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    A rerun overwrites the output. Null or empty text produces only `end_id`, and an empty input
    produces no frames. All rows are written, including duplicates: null ids sort last, and ties are
    broken by a hash of the text. Other columns are ignored.
    """
    spark = docs.sparkSession
    store = Store(docs.sparkSession, path)
    ship_package(spark)
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(get_parallelism(spark), *DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    write_partition = partial(
        _write_range,
        str(store.root),
        ManagedFolder(store.root, "ids").name,
        vocabulary,
        end_id,
    )
    with store.commit() as commit, CheckpointWorkspace(
        spark, "token-files"
    ) as workspace:
        frames = workspace.store(
            "frames",
            sorted_docs.select("doc_id", "text").mapInArrow(
                write_partition, FRAME_SCHEMA
            ),
        )
        frames_with_offsets = with_running_totals(
            frames, ["part", "position"], end=col("n_tokens"), frame=lit(1)
        )
        commit.replace(
            FRAME_INDEX,
            frames_with_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
                "part", "end"
            ),
        )
        commit.notes.update(tokenizer=vocabulary.version, end_id=end_id)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    ship_package(spark)
    store = Store(spark, path)
    num_partitions = get_parallelism(spark)
    frames = store.read(FRAME_INDEX).repartitionById(
        num_partitions, (col("frame") % num_partitions).cast("int")
    )
    return frames.mapInArrow(partial(_read_frames, str(store.root)), DOCUMENT_SCHEMA)


def encode_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
) -> bytes:
    """Serialize a frame in which document `i` has the tokens `token_ids[doc_offsets[i]:doc_offsets[i + 1]]`."""
    sections = simple8b.encode(token_ids)._asdict() | {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "doc_offsets": doc_offsets,
        "null_ids": doc_ids.is_null().to_numpy(zero_copy_only=False),
    }
    lengths = np.array([len(sections[name]) for name in SECTION_DTYPES], "<i8")
    body = b"".join(
        [
            lengths.tobytes(),
            *(
                sections[name].astype(dtype).tobytes()
                for name, dtype in SECTION_DTYPES.items()
            ),
        ]
    )
    return _build_header(body) + body


def decode_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a frame into document ids, token ids and document offsets. Inverse of `encode_frame`."""
    header, body = frame[:8], frame[8:]
    if header != _build_header(body):
        raise InputError("A frame of token ids is damaged.")
    lengths = np.frombuffer(body, "<i8", len(SECTION_DTYPES))
    sections, position = {}, lengths.nbytes
    for (name, dtype), length in zip(SECTION_DTYPES.items(), lengths):
        sections[name] = np.frombuffer(body, dtype, length, position)
        position += sections[name].nbytes
    encoded_ids = simple8b.EncodedIds(
        *(sections[name] for name in simple8b.EncodedIds._fields)
    )
    offsets = sections["doc_offsets"]
    return (
        pa.array(sections["doc_ids"], mask=sections["null_ids"]),
        simple8b.decode(encoded_ids, 0, offsets[-1]),
        offsets,
    )


def _build_header(body: bytes) -> bytes:
    return MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _resolve_file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_range(
    root: str,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    (fs, base_path), relative_path = (
        _resolve_file_system(root),
        f"{folder}/part-{partition_id:05d}-{uuid4().hex}.s8b",
    )
    with ExitStack() as stack:
        stream = None
        for docs in (
            docs
            for batch in batches
            for docs in iter_text_slices(batch, TOKENIZER_SLICE_BYTES)
        ):
            if stream is None:
                fs.create_dir(f"{base_path}/{folder}")
                stream = stack.enter_context(
                    fs.open_output_stream(f"{base_path}/{relative_path}")
                )
            token_ids, offsets = vocabulary.encode(docs["text"], end_id)
            frame = encode_frame(docs["doc_id"], token_ids, offsets)
            location = {
                "part": partition_id,
                "file": relative_path,
                "position": stream.tell(),
                "n_bytes": len(frame),
            }
            stream.write(frame)
            yield pa.RecordBatch.from_pylist(
                [location | {"n_documents": len(docs), "n_tokens": len(token_ids)}]
            )


def _read_frames(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_file_system(root)
    for frame in (frame for batch in batches for frame in batch.to_pylist()):
        with fs.open_input_file(f"{base_path}/{frame['file']}") as file:
            doc_ids, token_ids, offsets = decode_frame(
                file.read_at(frame["n_bytes"], frame["position"])
            )
        starts = frame["start"] + offsets[:-1]
        lengths = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": to_binary(token_ids, offsets),
            }
        )
