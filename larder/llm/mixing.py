"""Mix sources to target weights, where a document may belong to multiple sources.

Documents with the same set of sources are interchangeable, so allocation is planned per membership pattern: a
min-cost flow routes each pattern's tokens to the source quotas while minimizing repetition. A pattern's documents
are then treated as a cyclic token sequence in seeded order, and its sources are assigned consecutive intervals.
Only the few documents near an interval boundary need a shuffle; all others are allocated map-side.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from larder.llm.flow import Pattern, Source, route_tokens
from larder.llm.ordering import RangedOrder, draw, unique_column_name
from larder.sources.literals import create_literal_df

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


class Mixture(NamedTuple):
    """``documents`` with their allocations, and a ``sources`` summary: ``source, source_size, target, routed``."""

    documents: DataFrame
    sources: DataFrame


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    source: str = "source",
    size: Column | None = None,
    name: str = "mix",
    max_patterns: int = 100_000,
) -> Mixture:
    """Compute each document's copy count, splitting a budget of ``share`` of all tokens across sources by weight.

    The ``source`` column holds a name or an array of names. ``weights`` maps names to weights (default 0), or is a
    function that builds this mapping from all names in code point order, nulls last. ``size`` is a document's token
    count and defaults to its word count. No document is used more than ``max_repeats`` times: each target is capped
    at that multiple of its source's size, and the excess is redistributed. Sources that share documents may still
    be ``routed`` less than their targets. Documents are never split, so a source's allocation from a pattern is
    within one document of the routed amount.

    Adds the struct column ``name``, with fields ``size``, ``copies`` and ``credits`` (``source, copies``).
    Null is a valid source; a null or empty array means no source. Documents without tokens or sources are never
    selected. Duplicate rows and rows with a null id each count as a document. The result depends on the rows and
    the seed, not on the partitioning. Only per-pattern totals are collected to the driver; raises ``ValueError``
    if there are more than ``max_patterns`` patterns.
    """
    tokens_col, cell_col, plan_col, midpoint_col = (
        unique_column_name(docs, f"{name}_{suffix}")
        for suffix in ("tokens", "cell", "plan", "middle")
    )
    sized_docs = docs.withColumn(
        tokens_col,
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0)),
    )
    order = RangedOrder(
        sized_docs,
        F.col(tokens_col),
        _membership(docs, source),
        draw(seed, "doc_id"),
        ["doc_id", tokens_col],
    )

    pattern_sizes = _collect_patterns(order.totals, max_patterns)
    source_sizes = Counter()
    for pattern, total in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, total))
    weights = (
        weights(sorted(source_sizes, key=_null_last)) if callable(weights) else weights
    )
    caps = {src: max_repeats * total for src, total in source_sizes.items()}
    targets = capped_targets(
        Fraction(share) * sum(pattern_sizes.values()), weights, caps
    )
    flows = route_tokens(
        pattern_sizes,
        {src: round(target) for src, target in targets.items()},
        max_repeats,
    )

    plans = _build_allocation_plans(order.offsets, flows).select(
        F.struct("*").alias(plan_col)
    )
    with_plan = sized_docs.withColumn(cell_col, order.cell).join(
        F.broadcast(plans), F.expr(f"{cell_col}.group = {plan_col}.pattern")
    )
    # All offsets between two boundary cells get the same allocation, so use the end of the preceding one as the offset.
    boundary = F.array_max(
        F.filter(
            F.col(plan_col)["cuts"],
            lambda boundary: boundary["range"] <= F.col(cell_col)["range"],
        )
    )
    in_boundary_cell = boundary["range"].eqNullSafe(F.col(cell_col)["range"])
    exact_midpoint = (
        boundary["before"]
        + order.before_in_cell(cell_col)
        + F.shiftright(tokens_col, 1)
    )
    with_midpoint = with_plan.filter(~in_boundary_cell).withColumn(
        midpoint_col, F.coalesce(boundary["before"] + boundary["weight"], F.lit(0))
    )
    with_midpoint = with_midpoint.union(
        with_plan.filter(in_boundary_cell).withColumn(midpoint_col, exact_midpoint)
    )
    allocation = _allocate_copies(
        F.col(tokens_col), F.col(midpoint_col), F.col(plan_col)
    )
    documents = with_midpoint.withColumn(name, allocation).drop(
        tokens_col, cell_col, plan_col, midpoint_col
    )

    routed = Counter()
    for flow in flows.values():
        routed.update(flow)
    summary = [
        (src, total, float(targets[src]), routed[src])
        for src, total in source_sizes.items()
    ]
    sources = create_literal_df(
        docs.sparkSession,
        summary,
        "source string, source_size long, target double, routed long",
    )
    return Mixture(documents, sources)


def mixed_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its copy count from ``mix_sources``."""
    mix_col = unique_column_name(docs, "mix")
    allocated = mix_sources(docs, weights, name=mix_col, **options).documents
    return allocated.withColumn(
        mix_col, F.explode(F.array_repeat(F.lit(0), F.col(mix_col)["copies"]))
    ).drop(mix_col)


def capped_targets(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap to the others by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    positive_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _membership(docs: DataFrame, source: str) -> Column:
    names = (
        F.col(source)
        if isinstance(docs.schema[source].dataType, ArrayType)
        else F.array(source)
    )
    return F.sort_array(
        F.array_distinct(F.coalesce(names, F.array()).cast("array<string>"))
    )


def _null_last(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_patterns(totals: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    rows = totals.limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} combinations of sources."
        )
    return {
        tuple(pattern): total
        for pattern, total in sorted(
            rows, key=lambda row: list(map(_null_last, row[0]))
        )
    }


def _source_intervals(flow: Counter) -> list[tuple[Source, int, int]]:
    return [
        (source, stop - flow[source], stop)
        for source, stop in zip(flow, accumulate(flow.values()))
    ]


def _build_allocation_plans(
    offsets: DataFrame, flows: Mapping[Pattern, Counter]
) -> DataFrame:
    """Return each ``pattern`` with its ``total``, intervals (``stretches``) and the cells they end in (``cuts``)."""
    intervals = create_literal_df(
        offsets.sparkSession,
        [(list(pattern), _source_intervals(flow)) for pattern, flow in flows.items()],
        "pattern array<string>, stretches array<struct<source: string, start: long, stop: long>>",
    )
    is_boundary = "exists(stretches, stretch -> try_mod(stretch.stop, total) BETWEEN before AND before + weight - 1)"
    boundaries = F.expr(
        f"collect_list(IF({is_boundary}, struct(cell.range, before, weight), NULL)) AS cuts"
    )
    cells = offsets.join(F.broadcast(intervals), F.expr("cell.group = pattern"))
    return cells.groupBy("pattern", "total", "stretches").agg(boundaries)


def _allocate_copies(size: Column, midpoint: Column, plan: Column) -> Column:
    """Assign each copy of a document to the source whose interval contains its midpoint token."""

    def count_copies_before(position: Column) -> Column:
        return F.call_function(
            "div", position - midpoint + plan["total"] - 1, plan["total"]
        )

    def build_credit(interval: Column) -> Column:
        copies = (
            count_copies_before(interval["stop"])
            - count_copies_before(interval["start"])
        ).cast("int")
        return F.struct(interval["source"].alias("source"), copies.alias("copies"))

    credits = F.filter(
        F.transform(plan["stretches"], build_credit),
        lambda credit: (credit["copies"] > 0) & (size > 0),
    )
    copies = F.aggregate(credits, F.lit(0), lambda acc, credit: acc + credit["copies"])
    return F.struct(
        size.alias("size"), copies.alias("copies"), credits.alias("credits")
    )
