"""Convert texts to templates with typed placeholders for numbers, names and units, and hash their sliding windows."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.words import LETTER_OR_DIGIT, SpanHasher, Words

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Spelled-out units also match with a plural "s".
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram kilo ton tonne ounce pound milliliter millilitre liter litre gallon quart pint cup
    teaspoon tablespoon acre hectare millisecond second minute hour day week month year decade
    dollar cent euro yen rupee peso penny pennies percent degree celsius fahrenheit kelvin
    watt kilowatt volt ampere ohm joule calorie newton pascal hertz byte kilobyte megabyte gigabyte terabyte
""".split()
UNIT_SYMBOLS = """
    mm cm m km ft yd mi mg g kg oz lb lbs ml l gal ms sec secs min mins h hr hrs mph kph kmh kw kwh hz kb mb gb tb
    usd eur gbp $ € £ ¥ ₹ % °
""".split()
# Pronouns get a placeholder because they change when names are substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Words often capitalised at the start of a sentence. These are never classified as names.
SENTENCE_OPENERS = """
    a an the this that these those there here it its i we you they my our your their each every all some any no
    both if when while what which who whom whose why how where in on at of for from to with by about after before
    during since until and but or so then now also however because as is are was were do does did can could will
    would should has have had let given suppose assume find calculate compute solve determine explain write name
""".split()

_WORD_BYTES = LETTER_OR_DIGIT | np.isin(np.arange(256), list(b"$%_"))
_NORMALIZATION_RULES = (
    (r"[^\x00-\x5E\x60-\x7F\pL\pM\pN€£¥₹°]", " "),
    (r"[$€£¥₹%°]", r" \0 "),
    (r"(\d)[.,](\d)", r"\1_\2"),
    (r"(\d)(\pL)", r"\1 \2"),
)


def _build_kind_lookup() -> pd.Series:
    kinds = dict.fromkeys(SENTENCE_OPENERS, LITERAL) | dict.fromkeys(PRONOUNS, PRONOUN)
    kinds |= dict.fromkeys(NUMBER_WORDS, NUMBER)
    kinds |= dict.fromkeys(
        [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)], UNIT
    )
    return pd.Series(
        list(kinds.values()), Words(pa.array(list(kinds)), _WORD_BYTES).hashes, np.int8
    )


_KIND_BY_HASH = _build_kind_lookup()


class TokenizedTexts(NamedTuple):
    """A batch of texts as flat arrays holding each token's text index, kind and lowercase hash.

    ``heads`` holds the same hashes, except that names use only their last word, so "Mr Roy" matches "Roy".
    Token ``i`` spans the words from ``first_words[i]`` to ``first_words[i + 1]`` (exclusive).
    """

    verbatim: bool
    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    heads: np.ndarray
    first_words: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of the sliding windows of ``width`` tokens.

        Unless ``verbatim`` is set, a window must contain a placeholder and enough literal words to avoid matching
        arbitrary lists of names or numbers.
        """
        end_text_ids = self.owners[width - 1 :]
        starts = np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)
        if not self.verbatim:
            placeholder_cumsum = np.concatenate([[0], np.cumsum(self.kinds != LITERAL)])
            placeholder_counts = (
                placeholder_cumsum[starts + width] - placeholder_cumsum[starts]
            )
            starts = starts[
                (placeholder_counts > 0) & (3 * placeholder_counts <= 2 * width)
            ]
        canonical = np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )
        return starts, SpanHasher(canonical)(starts, starts + width)


class Template:
    """Verbatim and templated tokenizations (``readings``) of a batch of texts.

    Text ``i`` spans the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).

    The verbatim tokenization matches copies case-insensitively. The templated one uses a single placeholder for a
    whole name or number, so "Mary Jane" matches "Anna" and "twenty-five" matches "7".

    Punctuation and whitespace only act as delimiters. A number is either in ``NUMBER_WORDS``, or starts with a digit
    and may contain separators. Any unlisted word with a capital letter is part of a name, regardless of position.
    The same applies to a unit with a capital letter, such as "Newton", unless it is next to a number or another unit.
    """

    def __init__(self, texts: pa.Array):
        for pattern, replacement in _NORMALIZATION_RULES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        cased_hashes = Words(texts, _WORD_BYTES).hashes
        words = Words(pc.utf8_lower(texts), _WORD_BYTES)

        has_capital = cased_hashes != words.hashes
        kinds = np.where(has_capital, np.int8(NAME), np.int8(LITERAL))
        first_bytes = words.data[words.starts]
        starts_with_digit = (first_bytes >= ord("0")) & (first_bytes <= ord("9"))
        kinds[starts_with_digit] = NUMBER
        lookup_indices = _KIND_BY_HASH.index.get_indexer(words.hashes)
        kinds[lookup_indices >= 0] = _KIND_BY_HASH.to_numpy()[
            lookup_indices[lookup_indices >= 0]
        ]
        kinds[
            has_capital
            & (kinds == UNIT)
            & ~_has_marked_neighbour((kinds == NUMBER) | (kinds == UNIT), words.owners)
        ] = NAME

        literal_kinds = np.full_like(kinds, LITERAL)
        word_offsets = np.arange(len(kinds) + 1)
        self.bounds = words.bounds
        self.readings = (
            TokenizedTexts(
                True,
                words.owners,
                literal_kinds,
                words.hashes,
                words.hashes,
                word_offsets,
            ),
            _merge_slot_tokens(
                words,
                kinds,
                may_continue=(kinds == NAME) | (kinds == NUMBER) & ~starts_with_digit,
            ),
        )


def _has_marked_neighbour(is_marked: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are adjacent to a marked word in the same text."""
    same_text = np.diff(text_ids) == 0
    has_neighbour = np.zeros_like(is_marked)
    has_neighbour[1:] |= is_marked[:-1] & same_text
    has_neighbour[:-1] |= is_marked[1:] & same_text
    return has_neighbour


def _merge_slot_tokens(
    words: Words, kinds: np.ndarray, may_continue: np.ndarray
) -> TokenizedTexts:
    """Merge each ``may_continue`` word into a preceding word of the same kind if one space or hyphen separates them."""
    separators = words.data[words.ends[:-1]]
    adjacent = (words.starts[1:] - words.ends[:-1] == 1) & (
        (separators == ord(" ")) | (separators == ord("-"))
    )
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_continuation[1:-1] = (
        may_continue[1:]
        & adjacent
        & (np.diff(kinds) == 0)
        & (np.diff(words.owners) == 0)
    )
    boundaries = np.flatnonzero(~is_continuation)
    starts, stops = boundaries[:-1], boundaries[1:]
    token_hashes = SpanHasher(words.hashes)(starts, stops)
    head_hashes = np.where(kinds[starts] == NAME, words.hashes[stops - 1], token_hashes)
    return TokenizedTexts(
        False,
        words.owners[starts],
        kinds[starts],
        token_hashes,
        head_hashes,
        boundaries,
    )
