from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.packing import pack_pieces
from forecourt.llm.permutation import FeistelPermutation
from forecourt.llm.shards import ShardLayout, read_in_order, shard_name, write_shards
from forecourt.llm.tokens import Encoder, concatenate_documents, tokenize_and_split
from tests.builders import make_arrow_table, make_df, settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    read_table_rows,
    tokenizer_file,
)

EOS_TOKEN_ID = 49407
LAYOUT = ShardLayout(sequence_length=128, id_bytes=2, pad_id=9, sequences_per_shard=100)
PIECE_SCHEMA = "sequence_id bigint, offset bigint, ids binary"


def encode_texts(texts, eos_token_id):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]


def read_token_stream(folder, index):
    """Return the token ids of all sequences in pre-shuffle order, excluding padding."""
    sequences = list(read_in_order(folder))
    return np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted(index)]
    ).tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all() and (
        permutation.backward(slots) == indices
    ).all()


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(50_000)
    slots, other_slots = (
        FeistelPermutation(len(indices), key).forward(indices)
        for key in ("one", "other")
    )
    assert all(
        abs(np.corrcoef(a, b)[0, 1]) < 0.02
        for a, b in [(slots, other_slots), (slots, indices), (slots[1:], slots[:-1])]
    )
    large_permutation = FeistelPermutation(3 * 10**12, "one")
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_packed_pieces_round_trip_and_reads_resume_from_any_slot(spark, tmp_path):
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, EDGE_CASE_TEXTS),
            Encoder(spark, tokenizer_file(), EOS_TOKEN_ID, 2),
            128,
        ),
        128,
    )
    index = {
        row.sequence_id: row
        for row in write_shards(packed_df, str(tmp_path), "key", LAYOUT).collect()
    }
    sequences = list(read_in_order(str(tmp_path)))
    token_ids_by_doc = encode_texts(EDGE_CASE_TEXTS, EOS_TOKEN_ID)
    assert (
        sorted(row.slot for row in index.values()) == list(range(len(sequences)))
        and len(sequences) > 300
    )

    for piece in packed_df.collect():
        stored_ids = sequences[index[piece.sequence_id].slot][piece.offset :][
            : piece.length
        ]
        assert (
            stored_ids.tolist()
            == token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    for row in index.values():
        assert (
            crc32(
                (tmp_path / shard_name(row.shard)).read_bytes()[row.byte_offset :][:256]
            )
            == row.crc32
        )
        assert (sequences[row.slot][row.n_tokens :] == 9).all()
    for start_slot in (1, 100, 257, len(sequences)):
        assert np.array_equal(
            list(read_in_order(str(tmp_path), start_slot)), sequences[start_slot:]
        )


def test_concatenation_preserves_all_tokens_across_partitions(spark, tmp_path):
    texts = [text for text in EDGE_CASE_TEXTS if "endoftext" not in (text or "")]
    docs_df = (
        make_documents_df(spark, texts)
        .repartitionByRange(4, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    sequences_df = concatenate_documents(
        docs_df, Encoder(spark, tokenizer_file(), EOS_TOKEN_ID, 2), 128
    )
    index = write_shards(sequences_df, tmp_path.as_uri(), "key", LAYOUT).collect()
    assert read_token_stream(str(tmp_path), index) == sum(
        encode_texts(texts, EOS_TOKEN_ID), []
    )
    assert all(row.n_tokens == 128 for row in sorted(index)[:-1])


def test_shards_are_independent_of_range_count(spark, tmp_path):
    pieces_df = make_df(
        spark,
        PIECE_SCHEMA,
        [
            (sequence_id, 0, sequence_id.to_bytes(2, "little"))
            for sequence_id in range(450)
        ],
    )

    def write_and_read_shards(max_ranges):
        folder = tmp_path / str(max_ranges)
        index_df = write_shards(pieces_df, str(folder), "key", LAYOUT, max_ranges)
        return (
            len(index_df.inputFiles()),
            sorted(index_df.collect()),
            [f.read_bytes() for f in sorted(folder.glob("*.bin"))],
        )

    (n_coarse_tasks, *coarse_output), (n_fine_tasks, *fine_output) = (
        write_and_read_shards(2),
        write_and_read_shards(100),
    )
    assert (
        (n_coarse_tasks, n_fine_tasks) == (2, 5)
        and coarse_output == fine_output
        and len(coarse_output[1]) == 5
    )


def test_shards_are_independent_of_input_split_size(spark, tmp_path):
    for name in "abc":
        rows = make_document_rows(
            [generate_prose(f"{name}{n}", 100) for n in range(ord(name))]
        )
        pq.write_table(
            make_arrow_table(DOCUMENT_SCHEMA, rows),
            tmp_path / f"{name}.parquet",
            row_group_size=10,
        )

    def write_and_read_shards(split_bytes):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            docs_df = spark.read.parquet(f"{tmp_path}/*.parquet")
            sequences_df = concatenate_documents(
                docs_df, Encoder(spark, tokenizer_file(), EOS_TOKEN_ID, 2), 128
            )
        write_shards(sequences_df, f"{tmp_path}/{split_bytes}", "key", LAYOUT)
        return [
            path.read_bytes() for path in sorted(tmp_path.glob(f"{split_bytes}/*.bin"))
        ]

    assert write_and_read_shards("10000") == write_and_read_shards("10000000") != []


def test_failed_write_can_be_retried_and_completed_write_cannot_be_overwritten(
    spark, tmp_path
):
    with pytest.raises(Exception, match="gapless"):
        write_shards(
            make_df(spark, PIECE_SCHEMA, [(0, 0, b"aa"), (2, 0, b"cc")]),
            str(tmp_path),
            "key",
            LAYOUT,
        )
    with pytest.raises(Exception, match="overlap"):
        write_shards(
            make_df(spark, PIECE_SCHEMA, [(0, 0, b"aabb"), (0, 1, b"cc")]),
            str(tmp_path),
            "key",
            LAYOUT,
        )
    valid_df = make_df(spark, PIECE_SCHEMA, [(0, 0, b"aa"), (1, 0, b"bb")])
    assert write_shards(valid_df, str(tmp_path), "key", LAYOUT).count() == 2
    with pytest.raises(FileExistsError):
        write_shards(valid_df, str(tmp_path), "key", LAYOUT)


def test_empty_input_writes_no_shards(spark, tmp_path):
    empty_df = concatenate_documents(
        make_documents_df(spark, []),
        Encoder(spark, tokenizer_file(), EOS_TOKEN_ID, 2),
        128,
    )
    assert (
        write_shards(empty_df, str(tmp_path), "key", LAYOUT).collect()
        == list(read_in_order(str(tmp_path)))
        == []
    )


def test_sample_documents_round_trip(spark, sample_folder):
    index = queries.training_shards(spark, sample_folder).collect()
    texts = [row["text"] for row in read_table_rows(sample_folder, "documents")]
    assert read_token_stream(index[0].folder, index) == [
        token for ids in encode_texts(texts, 1) for token in ids
    ]


def test_duplicate_empty_and_unassigned_pieces_add_no_tokens(spark, tmp_path):
    pieces = [(0, 0, b"\1\0"), (0, 1, b"\2\0"), (1, 0, b"\3\0")]
    edge_cases = [
        (0, 0, None),
        (0, 1, b""),
        (2, 0, None),
        (None, 0, b"\4\0"),
        (5, None, b"\4\0"),
        (None, None, None),
    ]
    index = write_shards(
        make_df(spark, PIECE_SCHEMA, pieces + edge_cases + pieces),
        str(tmp_path),
        "key",
        LAYOUT,
    ).collect()
    assert [row.n_tokens for row in sorted(index)] == [2, 1, 0] and read_token_stream(
        str(tmp_path), index
    ) == [1, 2, 3]
