"""Test that token shards store each text exactly once, in a seeded order, and that reads can resume at any slot."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from larder.llm.feistel import FeistelPermutation
from larder.llm.token_files import TokenFolder, shard_name
from larder.llm.token_shards import write_token_shards
from larder.llm.tokenizer import Tokenizer
from tests.llm.corpus import documents, generate_text
from tests.support import settings

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (None, "no id"),
    (-3, "𠮷\x00é <|endoftext|>\n"),
    (-4, generate_text(0, 5000)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *[(-5, "a repeated row")] * 3,
    *((doc_id, generate_text(doc_id, doc_id % 9)) for doc_id in range(600)),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 100}


def vocabulary(filename: str = "byte_bpe_50k.tiktoken") -> Tokenizer:
    return Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], filename))


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> tuple[Path, list]:
    shard_dir = tmp_path_factory.mktemp("tokens") / "all shards"
    return shard_dir, sorted(
        write_token_shards(
            documents(spark, ROWS), str(shard_dir), vocabulary(), **SMALL_SHARD_OPTIONS
        ).collect()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert (
        sorted(permutation(indices))
        == list(indices)
        == list(permutation.inverse(permutation(indices)))
    )


def test_permutation_is_uncorrelated_with_input_order_and_across_keys():
    indices = np.arange(10_000) + 10**12
    orderings = [
        indices,
        *(FeistelPermutation(3 * 10**12, key)(indices) for key in (1, 2)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05


def test_unshuffled_sequences_decode_to_original_texts(written):
    token_folder = TokenFolder(str(written[0]))
    layout = token_folder.layout()
    sequences = list(token_folder.sequences())
    slots = FeistelPermutation(layout.sequences, layout.seed)(
        np.arange(layout.sequences)
    )
    assert [written[1][slot].sequence for slot in slots] == list(
        range(layout.sequences)
    )

    tokens = np.concatenate(
        [sequences[slot][: written[1][slot].n_tokens] for slot in slots]
    )
    encoded_docs = np.split(tokens, np.flatnonzero(tokens == layout.end_of_text) + 1)[
        :-1
    ]
    decoder = tokenizers.Tokenizer.from_buffer(vocabulary("byte_bpe_50k.json").content)
    assert Counter(
        decoder.decode(doc[:-1].tolist()) for doc in encoded_docs
    ) == Counter(text or "" for _, text in ROWS)


def test_index_locates_each_sequence_at_fixed_stride(written):
    shard_dir, index = written
    assert [row.slot for row in index] == list(range(len(index)))
    assert {len(shard) for shard in read_shard_bytes(shard_dir)[:-1]} == {100 * 64 * 2}
    for row in index:
        assert (
            zlib.crc32(
                (shard_dir / shard_name(row.shard)).read_bytes()[row.byte_offset :][
                    :128
                ]
            )
            == row.crc32
        )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


@pytest.mark.parametrize("slot", [1, 99, 100, 250, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    token_folder = TokenFolder(str(written[0]))
    assert (
        list(map(bytes, token_folder.sequences(slot)))
        == list(map(bytes, token_folder.sequences()))[slot:]
    )


def test_shard_bytes_are_independent_of_partitioning(spark, written, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_token_shards(
            documents(spark, ROWS[::-1]).repartition(5),
            str(tmp_path),
            vocabulary(),
            waves=1,
            **SMALL_SHARD_OPTIONS,
        )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_rejects_output_directory_with_existing_shards(spark, written):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), str(written[0]), vocabulary())


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_literal_special_tokens_do_not_encode_to_end_of_text(name):
    encoder = vocabulary(name).load()
    token_ids = encoder.encode("one <|endoftext|> two </s>")
    assert (
        encoder.end_of_text not in token_ids
        and max(*token_ids, encoder.end_of_text) < encoder.id_count
    )


@pytest.mark.parametrize("unit", [" ", "\n", "a", "1", "-"])
def test_encodes_long_single_character_run_without_truncation(unit):
    text = f"start{unit * 1_100_000}end"
    decoder = tokenizers.Tokenizer.from_buffer(vocabulary("byte_bpe_50k.json").content)
    assert len(decoder.decode(list(vocabulary().load().encode(text)))) == len(text)


@pytest.mark.parametrize("doc_id", [-1, None])
def test_skewed_duplicate_rows_are_preserved_and_distributed_across_blocks(
    spark, tmp_path, doc_id
):
    rows = [(doc_id, "same")] * 2001 + [
        (doc_id, "other"),
        *((i, "own") for i in range(2000)),
    ]
    index_df = write_token_shards(
        documents(spark, rows), f"{tmp_path}/shards", Tokenizer.from_file(), 1 << 15
    )
    blocks = [row.doc_ids for row in index_df.collect()]
    assert Counter(row_id for block in blocks for row_id in block) == Counter(
        row_id for row_id, _ in rows
    )
    assert max(block.count(doc_id) for block in blocks) < 700
