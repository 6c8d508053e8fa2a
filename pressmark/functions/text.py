"""Unicode-aware whitespace, tokenization and regex helpers."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
)

from pressmark.functions.columns import ColumnOrName, as_column, let, null_if_empty

SPACE = r"\p{IsWhite_Space}"
OUTER_SPACE = rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+\z"
WORD_CHARACTERS = r"\p{L}\p{Nd}"
# Java lookbehinds use whole code points only if the rest of the pattern contains a literal non-BMP character.
NON_BMP_LETTER = "\N{MATHEMATICAL BOLD CAPITAL A}"


def literal_pattern(text: str) -> str:
    """Build a regex that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def is_present(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Return null for null input."""
    return as_column(text).rlike(f"[^{SPACE}]")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return regexp_replace(text, OUTER_SPACE, "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, rf"{SPACE}(?:{SPACE}++|(?<! ))", " ")


def tidy(text: ColumnOrName) -> Column:
    """Collapse and trim whitespace, returning null if the result is empty."""
    return null_if_empty(trim(collapse_whitespace(text)))


def truncate(text: ColumnOrName, width: int) -> Column:
    """Truncate the text to ``width`` code points for display, ending in an ellipsis if it was shortened."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(as_column(text))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into an array of lowercase words.

    A word is a maximal run of letters and decimal digits. Tokenization happens first because
    lowercasing can turn one letter into a letter and a combining mark.
    """
    return transform(
        regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]++"), 0),
        lambda word: lower(word),
    )


def _split_term(term: str) -> list[str]:
    runs = groupby(term, lambda character: character.isalpha() or character.isdecimal())
    tokens = ["".join(run) for is_word, run in runs if is_word]
    if not tokens:
        raise ValueError(f"the search term {term!r} holds no word")
    return tokens


def term_words(term: str) -> list[str]:
    """Tokenize a search term using the same rules as :func:`words`."""
    return [word.lower() for word in _split_term(term)]


def term_count(text: ColumnOrName, term: str) -> Column:
    """Count the occurrences of a word, or of a phrase as consecutive words.

    A regex finds candidate matches without tokenizing the whole text. Java's case-insensitive
    matching is more permissive than lowercasing, so those few candidates are then verified.
    """
    first, *rest = map(literal_pattern, _split_term(term))
    phrase = f"[^{WORD_CHARACTERS}]++".join(
        [f"{first}(?<![{WORD_CHARACTERS}]{first})", *rest]
    )
    candidates = regexp_extract_all(
        text, lit(f"(?iu){phrase}(?![{WORD_CHARACTERS}{NON_BMP_LETTER}])"), 0
    )
    return array_size(
        F.filter(
            candidates, lambda candidate: words(candidate) == lit(term_words(term))
        )
    )


def word_counts(word_array: ColumnOrName) -> Column:
    """Count the occurrences of each distinct array element without a shuffle, returning (word, n) structs."""

    def run_length_encode(sorted_words: Column) -> Column:
        boundaries = transform(
            sorted_words,
            lambda word, i: when(~word.eqNullSafe(get(sorted_words, i + 1)), i),
        )
        return let(
            array_compact(boundaries),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_words, end).alias("word"),
                    (end - coalesce(get(run_ends, i - 1), lit(-1))).alias("n"),
                ),
            ),
        )

    return let(sort_array(word_array), run_length_encode)


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null instead of an empty string."""
    return null_if_empty(regexp_extract(text, pattern, group))
