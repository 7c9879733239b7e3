"""Write a corpus as shards of token ids in training order.

Documents are shuffled into blocks, and each block is tokenized once and packed into fixed-length sequences.
Cumulative block sizes give each sequence a global index, a keyed Feistel permutation maps that index to a slot, and
each range of slots is written to one shard file.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.feistel import FeistelPermutation
from larder.llm.ordering import draw
from larder.llm.token_files import ShardLayout, TokenFolder, shard_name
from larder.llm.tokenizer import Encoder, Tokenizer
from larder.llm.workspace import Workspace
from larder.operators.partitioning import get_shuffle_partitions
from larder.sources.files import has_data_files
from larder.sources.literals import create_literal_df

DOCUMENTS_PER_BLOCK = 256
MAX_BLOCKS = 1 << 18
_TOKENS_PER_BATCH = 1 << 20
_PACKED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "number_in_block": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


def write_token_shards(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Write shards, an index and a manifest to a new directory accessible to all executors, and return the index.

    The index has one row per sequence: ``slot``, ``shard`` and ``byte_offset`` give its location, and ``sequence`` is
    its position before the permutation. ``n_tokens`` excludes the padding in a block's last sequence. ``doc_ids``
    lists the documents it contains tokens from, in order, and ``crc32`` is the checksum of its bytes. Shards are
    written in ``waves`` jobs, so that only a fraction of the tokens is held in shuffle files alongside the output.

    Each row's full text is written once, followed by the end-of-text id, which is also used for padding. Null or
    empty text produces only that id. Duplicate rows and rows with a null id are all written, and heavily duplicated
    rows are spread across tasks. Other columns are ignored. Empty input produces no shards. The output depends on
    the rows and the seed, not on the partitioning. Raises ``FileExistsError`` if ``output_dir`` already contains files.
    """
    spark = docs_df.sparkSession
    target = TokenFolder(output_dir)
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError("Sequences, shards and waves need a size of at least 1.")
    if has_data_files(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    encoder = tokenizer.load()
    with Workspace(spark, "token-shards") as workspace:
        packed_df = workspace.store(
            _pack(
                _partition_into_blocks(docs_df, seed, workspace),
                tokenizer,
                sequence_length,
            ),
            "sequences",
        )
        numbered_df, count = _number_sequences(packed_df)
        layout = ShardLayout(
            count,
            sequence_length,
            sequences_per_shard,
            _token_dtype(encoder),
            encoder.end_of_text,
            tokenizer.file_name,
            seed,
        )
        assigned_df = _assign_shard_slots(numbered_df, layout)
        index_df = assigned_df.select(
            "slot", "shard", "byte_offset", "sequence", "n_tokens", "doc_ids", "crc32"
        )
        index_df.write.parquet(f"{output_dir}/index.parquet")
        bounds = sorted({layout.shards * wave // waves for wave in range(waves + 1)})
        bytes_written = sum(
            _write_shards(assigned_df, range(start, stop), target)
            for start, stop in pairwise(bounds)
        )
    if bytes_written != count * layout.stride:
        raise OSError(
            f"The shards in {output_dir} have {bytes_written} bytes instead of {count * layout.stride}."
        )
    target.write_manifest(layout)
    return spark.read.schema(index_df.schema).parquet(f"{output_dir}/index.parquet")


def _token_dtype(encoder: Encoder) -> str:
    return "<u2" if encoder.id_count <= 1 << 16 else "<u4"


def _partition_into_blocks(
    docs_df: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Return ``block, doc_id, text`` rows, with each block in a single partition and in seeded random order."""
    num_blocks = min(MAX_BLOCKS, docs_df.count() // DOCUMENTS_PER_BLOCK + 1)
    salted_df = _salt_duplicates(
        docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        num_blocks,
        workspace,
    )
    keyed_df = salted_df.withColumn("draw", draw(seed, "doc_id", "text", "portion"))
    # Tokenization is far more expensive than the data size suggests, so Spark must not coalesce these partitions.
    blocks_df = keyed_df.withColumn(
        "block", F.floor(F.col("draw") * num_blocks)
    ).repartition(get_shuffle_partitions(docs_df), "block")
    exploded_df = blocks_df.select(
        "block",
        "draw",
        "doc_id",
        "text",
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))),
    )
    copy_number = F.row_number().over(
        Window.partitionBy("block", "draw").orderBy("doc_id")
    )
    sorted_df = exploded_df.withColumn("copy", copy_number).sortWithinPartitions(
        "block", "copy", "draw"
    )
    return sorted_df.select("block", "doc_id", "text")


def _salt_duplicates(df: DataFrame, num_blocks: int, workspace: Workspace) -> DataFrame:
    """Add a ``portion`` salt and ``copies`` count to spread heavily duplicated rows across blocks and avoid skew."""
    id_counts_df = df.groupBy(F.col("doc_id").alias("id")).count()
    hot_ids_df = workspace.store(
        id_counts_df.filter(F.col("count") > DOCUMENTS_PER_BLOCK).select("id"),
        "frequent-ids",
    )
    regular_df, skewed_df = (
        df.join(hot_ids_df, F.expr("doc_id <=> id"), how)
        for how in ("left_anti", "left_semi")
    )
    salt = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(num_blocks))))
    exploded_df = (
        skewed_df.groupBy("doc_id", "text").count().withColumn("portion", salt)
    )
    salted_df = exploded_df.selectExpr(
        "doc_id",
        "text",
        "portion",
        f"int((count - portion) DIV {num_blocks} + 1) AS copies",
    )
    return regular_df.selectExpr("*", "bigint(NULL) AS portion", "1 AS copies").union(
        salted_df
    )


def _pack(blocks_df: DataFrame, tokenizer: Tokenizer, seq_len: int) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.load()
        rows = (
            (block, index, *sequence)
            for block, block_rows in groupby(_rows(batches), key=itemgetter(0))
            for index, sequence in enumerate(
                _pack_sequences(block_rows, encoder, seq_len)
            )
        )
        while batch_rows := list(islice(rows, 1 + _TOKENS_PER_BATCH // seq_len)):
            yield pa.record_batch(list(zip(*batch_rows)), _PACKED_SCHEMA)

    schema = "block long, number_in_block long, n_tokens int, doc_ids array<long>, tokens binary"
    return blocks_df.mapInArrow(pack_blocks, schema).withColumn(
        "crc32", F.crc32("tokens")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS_PER_BLOCK):
            yield from zip(
                *batch.slice(start, DOCUMENTS_PER_BLOCK).to_pydict().values()
            )


def _pack_sequences(
    block_rows: Iterable[tuple], encoder: Encoder, seq_len: int
) -> Iterator[tuple[int, list, bytes]]:
    sequence = np.empty(seq_len, _token_dtype(encoder))
    num_tokens = 0
    doc_ids = []
    for _, doc_id, text in block_rows:
        tokens = np.append(encoder.encode(text or ""), encoder.end_of_text)
        while len(tokens):
            chunk = tokens[: seq_len - num_tokens]
            tokens = tokens[seq_len - num_tokens :]
            sequence[num_tokens : num_tokens + len(chunk)] = chunk
            num_tokens += len(chunk)
            doc_ids.append(doc_id)
            if num_tokens == seq_len:
                yield num_tokens, doc_ids, sequence.tobytes()
                num_tokens, doc_ids = 0, []
    if num_tokens:
        sequence[num_tokens:] = encoder.end_of_text
        yield num_tokens, doc_ids, sequence.tobytes()


def _number_sequences(packed_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a global ``sequence`` index and return the total count too. Collects at most ``MAX_BLOCKS`` rows."""
    offsets, count = [], 0
    for block, size in sorted(packed_df.groupBy("block").count().collect()):
        offsets.append((block, count))
        count += size
    offsets_df = F.broadcast(
        create_literal_df(
            packed_df.sparkSession, offsets, "block long, first_sequence long"
        )
    )
    return (
        packed_df.join(offsets_df, "block").withColumn(
            "sequence", F.expr("first_sequence + number_in_block")
        ),
        count,
    )


def _assign_shard_slots(numbered_df: DataFrame, layout: ShardLayout) -> DataFrame:
    permutation = FeistelPermutation(layout.sequences, layout.seed)

    @F.arrow_udf("long")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation(sequence_ids.to_numpy()))

    return numbered_df.withColumn("slot", compute_slots("sequence")).withColumns(
        {
            "shard": F.expr(f"slot DIV {layout.sequences_per_shard}"),
            "byte_offset": F.col("slot") % layout.sequences_per_shard * layout.stride,
        }
    )


def _write_shards(assigned_df: DataFrame, shards: range, target: TokenFolder) -> int:
    """Write the given shards and return the number of bytes written.

    Each task writes a range of whole shards. Slots are contiguous, so balanced ranges are known without sampling.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), key=itemgetter(0)):
            yield pa.record_batch(
                {"size": [target.write(shard_name(shard), map(itemgetter(1), rows))]}
            )

    num_tasks = min(len(shards), get_shuffle_partitions(assigned_df))
    wave_df = assigned_df.filter(F.col("shard").between(shards[0], shards[-1]))
    partitioned_df = wave_df.repartitionById(
        num_tasks, F.expr(f"int((shard - {shards[0]}) * {num_tasks} DIV {len(shards)})")
    )
    sorted_df = partitioned_df.sortWithinPartitions("slot").select("shard", "tokens")
    return (
        sorted_df.mapInArrow(write_files, "size long")
        .agg(F.sum("size"))
        .collect()[0][0]
        or 0
    )
