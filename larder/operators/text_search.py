"""Match search terms against names using an n-gram index to avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import fold_case
from larder.operators.joins import lookup_join
from larder.sources.scratch import materialize

NGRAM_LENGTH = 3
MAX_BROADCAST_CHARACTERS = 1_000_000

# Regex equivalents of LIKE escapes and wildcards. The replacements must be applied in this order.
_LIKE_TO_REGEX = {
    "\\\\": r"\x5c",
    "\\%": r"\x25",
    "\\_": r"\x5f",
    "_": ".",
    "%": ")(?>.*?",
}


def contains_search(name: Column | str, search: Column | str) -> Column:
    """Return whether a name contains a search term, ignoring case.

    In a search term, ``%`` matches zero or more characters, ``_`` matches one, and a backslash escapes the next one.
    """
    return F.rlike(fold_case(name), _regex(_to_like_pattern(search)))


def search_join(
    searches: DataFrame,
    items: DataFrame,
    term_col: str,
    name: str,
    scope: str | None = None,
) -> DataFrame:
    """Join each distinct term in ``term_col`` to every item whose ``name`` contains it, as in ``contains_search``.

    If ``scope`` is given, a search only matches items whose ``scope`` array contains the search's ``scope`` value.

    A matching name must contain every literal substring of the term. Each term is therefore equi-joined to the names
    that contain its rarest n-gram of up to three characters, and the full regex runs only on those candidates. A
    wildcard-only term uses the empty n-gram, which every name contains.
    """
    postings = _explode_ngrams(items.withColumn("_folded", fold_case(name)))
    scope_cols = [scope] if scope else []
    terms = searches.select(term_col, *scope_cols).distinct()
    term_ngrams = terms.withColumn(
        "_gram", F.explode_outer(_required_ngrams(_to_like_pattern(term_col)))
    )
    ngram_counts = lookup_join(
        term_ngrams, postings.groupBy("_gram").count(), "_gram", "left"
    )
    rarest = ngram_counts.groupBy(term_col, *scope_cols).agg(
        F.expr("min_by(_gram, struct(coalesce(count, 0), _gram)) AS _gram")
    )
    search_keys = materialize(
        rarest.withColumn("_regex", _regex(_to_like_pattern(term_col))),
        "search-anchors",
    )

    # Spark estimates the postings at one row per name, so it might broadcast them when the search side is large.
    if search_keys.selectExpr(
        f"sum(length(_regex)) > {MAX_BROADCAST_CHARACTERS}"
    ).first()[0]:
        search_keys = search_keys.hint("merge")
    scoped_postings = (
        postings.withColumn(scope, F.explode_outer(scope)) if scope else postings
    )
    candidates = lookup_join(
        scoped_postings, search_keys, ["_gram", *scope_cols]
    ).filter("_gram = '' OR instr(_folded, _gram) = _start")
    return candidates.filter(F.rlike("_folded", "_regex")).select(
        term_col, *items.columns
    )


def _to_like_pattern(search: Column | str) -> Column:
    """Convert a search term to a ``LIKE`` pattern, keeping only the escapes of backslashes and wildcards."""
    contains_pattern = F.concat(F.lit("%"), fold_case(search), F.lit("%"))
    return F.regexp_replace(contains_pattern, r"(?s)(\\[\\%_])|\\(.)", "$1$2")


def _regex(pattern: Column) -> Column:
    """Convert a ``LIKE`` pattern to a regex whose atomic groups take the first match of each ``%``-delimited segment.

    ``LIKE`` itself backtracks over every segment position, so one search with a dozen wildcards could stall the job.
    """
    body = F.regexp_replace(pattern, r"[\p{Punct}&&[^\\%_]]", r"\\$0")
    for token, replacement in _LIKE_TO_REGEX.items():
        body = F.replace(body, F.lit(token), F.lit(replacement))
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def _required_ngrams(pattern: Column) -> Column:
    def extract_ngrams(segment: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(segment) - (NGRAM_LENGTH - 1), F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.substring(segment, start, NGRAM_LENGTH)
        )

    return F.array_distinct(
        F.flatten(F.transform(F.split(pattern, r"[\\%_]"), extract_ngrams))
    )


def _explode_ngrams(items: DataFrame) -> DataFrame:
    """Explode ``_folded`` into one row per n-gram of up to ``NGRAM_LENGTH`` characters, plus a trailing empty one."""
    remaining = "length(_folded) + 1 - _start"
    return (
        items.selectExpr(
            "*", "explode_outer(sequence(1, length(_folded) + 1)) AS _start"
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(least(1, {remaining}), least({NGRAM_LENGTH}, {remaining}))) AS _length",
        )
        .selectExpr("*", "substring(_folded, _start, _length) AS _gram")
    )
