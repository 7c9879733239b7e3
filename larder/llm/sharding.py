"""Build shards that each match the corpus's source distribution, using proportional stratified interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.ordering import RangedOrder, draw, unique_column_name


def assign_shards(
    docs_df: DataFrame, num_shards: int, seed: int = 0, stratify_col: str = "source"
) -> DataFrame:
    """Add ``shard`` (zero-based) and ``slot`` (zero-based and contiguous within the shard) to every row.

    Each source's rows are shuffled using the seed and spaced evenly between 0 and 1: row ``r`` of ``n`` gets
    position ``(r + phase) / n``. The phase is random per source so that small sources do not cluster in the middle.
    Sorting by that fraction interleaves the sources, and the sorted rows are split into equal ranges. Shard row
    counts differ by at most one, and any range of slots approximates the overall source distribution.

    The result depends on the ids, sources and seed, not on the partitioning. Null is treated as a separate source.
    Duplicate rows and rows with a null id each get a slot; rows with the same source and id are interchangeable.
    Other columns pass through two shuffles unchanged, except that an existing ``shard`` or ``slot`` is overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    source, weight = F.col(stratify_col), F.lit(1)
    rank_col = unique_column_name(docs_df, "rank")
    position_col = unique_column_name(docs_df, "place")

    ranked_df = RangedOrder(
        docs_df, weight, source, draw(seed, "doc_id"), ["doc_id"]
    ).with_running_total(rank_col)
    fraction = (F.col(rank_col)["before"] + draw(seed, source)) / F.col(rank_col)[
        "total"
    ]
    interleaved_df = RangedOrder(
        ranked_df, weight, F.lit(0), fraction, [source, F.col(rank_col)["before"]]
    ).with_running_total(position_col)

    shard_expr = f"{position_col}.before * {num_shards} DIV {position_col}.total"
    shard_start_expr = (
        f"(({shard_expr}) * {position_col}.total + {num_shards - 1}) DIV {num_shards}"
    )
    columns = {
        "shard": F.expr(shard_expr).cast("int"),
        "slot": F.expr(f"{position_col}.before - {shard_start_expr}"),
    }
    return interleaved_df.withColumns(columns).drop(rank_col, position_col)


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in part-number order yields rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
