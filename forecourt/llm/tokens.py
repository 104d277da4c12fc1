"""Tokenize documents and split the token ids into fixed-length training sequences.

Token ids are stored as binary columns of little-endian unsigned integers, which shuffle far less data than arrays.
"""

import os
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from forecourt.llm.texts import encode_utf8
from forecourt.workspace import materialize

_MAX_CACHED_WORDS = 500_000
# Capitalized or punctuated variants are cheap to derive from the base word, so cache only the earliest (most common).
_MAX_CACHED_VARIANTS = 100_000
_MAX_CACHED_WORD_LENGTH = 40
_TRAILING_PUNCTUATION = b'.,;:!?)"#$%&*'
_PROBE_TEXT = (
    b' Two  words,\nthen\tit\'s 12. Really?! (Caf\xc3\xa9s) "50%" a; b: c# d$ e% f& g* '
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_BYTES_PER_LOOKUP = 4 * 2**20
_ROWS_PER_BATCH = 512
_SEQUENCES_PER_SEGMENT = 4

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)
_STREAM_KEYS = ["file", "split", "task"]
_SEGMENTS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["split", "task", "start", "end"], pa.int64()),
        "ids": pa.binary(),
    }
)


class _WordCache(dict):
    """Cache of token ids by word. Words repeat so often that cache hits avoid most of the tokenization work."""

    def __init__(self, definition: str, id_format: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_format = id_format
        self._spelling = self._spell_letters()
        self._is_plain = re.compile(
            f"[{''.join(map(chr, self._spelling))} ]+"
        ).fullmatch
        self._ignores_case = self._at_once(b"AZ") == self._at_once(b"az")
        added = [
            f"a{token.content}b {token.content}"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + " ".join(added).encode()
        self._words_stand_alone = self._word_by_word(pa.array([probe])) == [
            self._at_once(probe)
        ]

    def _spell_letters(self) -> dict[int, str]:
        """Map Latin letters to their normalized, pre-tokenized form, so all-Latin words can skip those slow steps."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letters = (
            _LATIN_LETTERS
            if normalizer is not None and pre_tokenizer is not None
            else ""
        )
        pre_tokens = {
            ord(char): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))
            for char in letters
        }
        return {
            code_point: tokens[0][0]
            for code_point, tokens in pre_tokens.items()
            if len(tokens) == 1
        }

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_format}", *ids)

    def _at_once(self, text: bytes) -> bytes:
        encoded = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return self._packed(encoded[0].ids)

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        distinct = words.values.dictionary_encode()
        ids = pa.array(
            [
                self[word]
                for word in distinct.dictionary.view(pa.binary()).to_numpy(False)
            ],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(distinct.indices)), b""
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        base_word = stripped.lower() if self._ignores_case else stripped
        decoded = base_word.decode(errors="replace")
        cache_limit = _MAX_CACHED_WORDS
        if not self._is_plain(decoded):
            ids = self._at_once(word)
        elif base_word != word:
            ids = self[base_word] + self[word[len(stripped) :]]
            cache_limit = _MAX_CACHED_VARIANTS
        else:
            ids = self._packed(
                [
                    token.id
                    for token in self._model.tokenize(decoded.translate(self._spelling))
                ]
            )
        if len(self) < cache_limit and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. Whitespace-sensitive tokenizers encode whole texts, bypassing the cache."""
        return (
            self._word_by_word(texts)
            if self._words_stand_alone
            else list(map(self._at_once, texts.to_pylist()))
        )


class Encoder:
    """A ``tokenizers`` file broadcast to the executors, with ids of ``id_bytes`` (2 or 4) and EOS token ``end_id``."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, end_id: int, id_bytes: int = 4
    ):
        self.id_bytes = id_bytes
        self._id_format = {2: "H", 4: "I"}[id_bytes]
        self._end = struct.pack(f"<{self._id_format}", end_id)
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each UTF-8 text, with the EOS token appended."""
        # Workers reuse broadcast values across tasks, so a cache stored in one is reused too.
        worker_state = self._shared.value
        if "words" not in worker_state:
            worker_state["words"] = _WordCache(
                worker_state["definition"], self._id_format
            )
        batch_size = len(texts) * _BYTES_PER_LOOKUP // (texts.nbytes + 1) + 1
        for start in range(0, len(texts), batch_size):
            yield from (
                ids + self._end
                for ids in worker_state["words"].encode(
                    texts[start : start + batch_size]
                )
            )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)


def tokenize_and_split(
    documents: DataFrame, encoder: Encoder, max_length: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of ``max_length`` tokens; the last piece may be shorter.

    Each piece has its ``doc_id``, its token offset in the document (``start``), its ``length``, its ``ids`` and the
    document's total token count (``doc_tokens``). Null or empty text produces one piece containing the EOS token.
    Duplicate rows produce duplicate pieces, a null ``doc_id`` is preserved, and other columns are ignored.
    """
    id_bytes = encoder.id_bytes

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                n_tokens = len(ids) // id_bytes
                for start in range(0, n_tokens, max_length):
                    end = min(start + max_length, n_tokens)
                    yield doc_id, start, end - start, ids[
                        start * id_bytes : end * id_bytes
                    ], n_tokens

    texts = documents.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: _to_record_batches(iter_pieces(batches), _PIECES_SCHEMA),
        from_arrow_schema(_PIECES_SCHEMA),
    )


def _rechunk(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        aligned_length = len(buffer) - len(buffer) % size
        yield from (
            buffer[start : start + size] for start in range(0, aligned_length, size)
        )
        buffer = buffer[aligned_length:]
    if buffer:
        yield buffer


def concatenate_documents(
    documents: DataFrame, encoder: Encoder, sequence_length: int
) -> DataFrame:
    """Tokenize and concatenate every ``text``, then split into fixed-length sequences; only the last may be shorter.

    Returns pieces with ``sequence_id`` (contiguous from 0), ``offset`` and ``ids``. Documents keep their file order,
    falling back to partition order, so token ids are never shuffled and the result is independent of Spark's input
    splits. Null text is treated as empty, rows are not deduplicated, and other columns are ignored.
    """
    id_bytes = encoder.id_bytes
    segment_length = _SEQUENCES_PER_SEGMENT * sequence_length

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *batch.select(_STREAM_KEYS).to_pydict().values(),
                encoder.encode(batch["text"]),
            )

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for stream_key, rows in groupby(encode_batches(batches), lambda row: row[:-1]):
            for index, ids in enumerate(
                _rechunk((row[-1] for row in rows), segment_length * id_bytes)
            ):
                yield *stream_key, index * segment_length, index * segment_length + len(
                    ids
                ) // id_bytes, ids

    texts = documents.select(
        F.input_file_name(),
        F.input_file_block_start(),
        F.spark_partition_id(),
        encode_utf8("text"),
    )
    tokenized = texts.toDF(*_STREAM_KEYS, "text").mapInArrow(
        lambda batches: _to_record_batches(iter_segments(batches), _SEGMENTS_SCHEMA),
        from_arrow_schema(_SEGMENTS_SCHEMA),
    )
    segments = materialize(tokenized, "token-stream", compression="zstd")
    # The global window and broadcast cover one row per input split, no more than Spark holds to plan the scan.
    stream_offset = F.sum(F.max("end")).over(Window.orderBy(_STREAM_KEYS)) - F.max(
        "end"
    )
    joined = segments.join(
        F.broadcast(segments.groupBy(_STREAM_KEYS).agg(stream_offset.alias("earlier"))),
        _STREAM_KEYS,
    )

    first_pos = F.col("earlier") + F.col("start")
    last_pos = F.col("earlier") + F.col("end") - 1
    sequence_id = F.explode(
        F.sequence(
            F.floor(first_pos / sequence_length), F.floor(last_pos / sequence_length)
        )
    )
    relative_start = first_pos - F.col("sequence_id") * sequence_length
    offset = F.greatest(relative_start, F.lit(0))
    slice_start = F.greatest(-relative_start, F.lit(0))
    ids = F.substring(
        "ids",
        (slice_start * id_bytes + 1).cast("int"),
        ((sequence_length - offset) * id_bytes).cast("int"),
    )
    return joined.withColumn("sequence_id", sequence_id).select(
        "sequence_id", offset.alias("offset"), ids.alias("ids")
    )
