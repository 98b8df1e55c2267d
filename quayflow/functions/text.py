"""Unicode-aware trimming, casing and splitting."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Word delimiters: whitespace plus the ASCII file, group, record and unit separators.
WORD_SEPARATORS = WHITE_SPACE + "\x1c\x1d\x1e\x1f"

_WORD_SEPARATOR_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Skip leading whitespace, then capture through the first terminator followed by whitespace, or to the end.
_SENTENCE_PATTERN = rf"(?:{_WORD_SEPARATOR_PATTERN}+|\A)((?:[^.!?]+|[.!?](?!{_WORD_SEPARATOR_PATTERN}))*+[.!?]?)"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim the given characters from both ends of the text."""
    return F.btrim(text, F.lit(characters))


def title_case(text: Column) -> Column:
    """Title-case each run of cased letters: `4x4 t-SHIRT` becomes `4X4 T-Shirt`."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0
    )
    title_cased = F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
    # Fast path: most names are already a single capitalized word and need no tokenization.
    return F.when(text.rlike(r"\A[A-Z][a-z]*\z"), text).otherwise(title_cased)


def default_if_empty(text: Column, placeholder: str = "UNK") -> Column:
    """Replace null or empty text with the placeholder."""
    return F.when(text != "", text).otherwise(placeholder)


def words(line: Column) -> Column:
    """Split a line on whitespace. The first and last tokens may be empty."""
    return F.split(line, f"{_WORD_SEPARATOR_PATTERN}+")


def sentences(line: Column) -> Column:
    """Trim a line and split it on whitespace that follows `.`, `!` or `?`. Elements may be empty."""
    # Trimming scans the whole line, so skip it for valid UTF-8 with no trailing whitespace.
    needs_trim = reduce(or_, map(line.endswith, WORD_SEPARATORS)) | ~F.is_valid_utf8(
        line
    )
    trimmed = F.when(needs_trim, strip(line, WORD_SEPARATORS)).otherwise(line)
    # Unlike `split`, this does not recompile the regex for every row.
    return F.regexp_extract_all(trimmed, F.lit(_SENTENCE_PATTERN), 1)
