"""Expressions for cleaning, repairing, standardizing and splitting review text.

Everything runs in the JVM except where Spark has no built-in function: HTML entity decoding,
Windows-1252 mojibake repair and Unicode normalization.
"""

import html
import re
import unicodedata
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import StringType

from sentifold.functions.portions import iter_chunk_slices

# Unicode whitespace plus U+001C to U+001F, as literal characters and as the body of a regex character class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Scraping artifacts and their replacements, applied in order.
MARKUP_REPLACEMENTS = (
    ("#39;", "'"),
    ("amp;", "&"),
    ("#146;", "'"),
    ("nbsp;", " "),
    ("#36;", "$"),
    ("\\n", "\n"),
    ("quot;", "'"),
    ("<br />", "\n"),
    ('\\"', '"'),
    ("<unk>", "u_n"),
    (" @.@ ", "."),
    (" @-@ ", "-"),
    ("\\", " \\ "),
)

# Typographic variants and their standard forms, applied in order.
TYPOGRAPHIC_REPLACEMENTS = (
    ("\N{EN DASH}", "-"),
    ("\N{EM DASH}", "-"),
    ("\N{HORIZONTAL BAR}", "-"),
    ("\N{HORIZONTAL ELLIPSIS}", "..."),
    ("\N{ACUTE ACCENT}", "'"),
    ("<br /><br />", ""),
)

# Punctuation that standardization pads with spaces, as the body of a regex character class.
SPACED_PUNCTUATION_CLASS = r"""-~!";?+,)(/*\[\]}{|_\\"""

_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\ufeff]"
_TRAIL_BYTE = "[" + bytes(range(0x80, 0xC0)).decode("cp1252", errors="ignore") + "]"
_MOJIBAKE_PATTERN = re.compile(
    f"[ÂÃ]{_TRAIL_BYTE}|â{_TRAIL_BYTE}{{2}}|ð{_TRAIL_BYTE}{{3}}"
)
# Eight digits already exceed the maximum code point, so any further digits can be ignored.
_HTML_ENTITY_PATTERN = re.compile(
    r"&#0*([0-9]{1,8})[0-9]*;?|&#[xX]0*([0-9a-fA-F]{1,8})[0-9a-fA-F]*;?|&[a-zA-Z0-9]{1,32};?"
)


def _apply_text_udf(transform: Callable[[str], str], text: Column) -> Column:
    """Apply a Python string function to non-null, non-empty values, processing each batch in chunks."""

    def transform_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and transform(value)
                for value in texts.to_numpy(zero_copy_only=False)
            ],
            texts.type,
        )

    def transform_batch(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [transform_chunk(texts[rows]) for rows in iter_chunk_slices(texts)]
            or [texts]
        )
        # The transformed chunks are a second copy of the batch and can only be released after concatenation.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(transform_batch, StringType())(text)


def _decode_entity(match: re.Match) -> str:
    decimal, hexadecimal = match.groups()
    if not (decimal or hexadecimal):
        return html.unescape(match[0])
    code_point = int(decimal) if decimal else int(hexadecimal, 16)
    # Python drops control characters and noncharacters, which HTML5 keeps.
    return html.unescape(f"&#{code_point};") or chr(code_point)


def _unescape(text: str) -> str:
    return _HTML_ENTITY_PATTERN.sub(_decode_entity, text)


def _fix_mojibake(match: re.Match) -> str:
    try:
        return match[0].encode("cp1252").decode("utf-8")
    except UnicodeDecodeError:
        return match[0]


def _repair_text(text: str) -> str:
    return unicodedata.normalize(
        "NFC",
        re.sub(_CONTROL_CHAR_PATTERN, "", _MOJIBAKE_PATTERN.sub(_fix_mojibake, text)),
    )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    """Apply literal replacements in order. ``text`` is evaluated once for each, so it should be a plain column.

    Spark searches for a string several times faster than it replaces one, and it skips a replacement whose search
    string is empty. Each replacement is therefore disabled for rows that lack the first word of its search string.
    This is safe as long as earlier replacements cannot produce any part of a later search string except its spaces.
    """
    result = text
    for old, new in replacements:
        result = replace(
            result, when(text.contains(old.split()[0]), old).otherwise(""), lit(new)
        )
    return result


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return regexp_replace(text, r"\r\n?", "\n")


def replace_markup(text: Column) -> Column:
    """Apply :data:`MARKUP_REPLACEMENTS`, treating null as an empty string."""
    return coalesce(_apply_replacements(text, MARKUP_REPLACEMENTS), lit(""))


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in a single pass. Only values containing an ampersand are sent to Python.

    ``text`` is evaluated three times, so it should be a plain column.
    """
    return coalesce(_apply_text_udf(_unescape, when(text.contains("&"), text)), text)


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive ASCII spaces into one."""
    return regexp_replace(text, "  +", " ")


def repair_characters(text: Column) -> Column:
    """Fix mojibake (UTF-8 decoded as Windows-1252), drop control characters and normalize to NFC.

    Only non-ASCII values are sent to Python. ``text`` is evaluated several times, so it should be a plain column.
    """
    non_ascii_text = when(octet_length(text) > length(text), text)
    return coalesce(
        _apply_text_udf(_repair_text, non_ascii_text),
        regexp_replace(text, _CONTROL_CHAR_PATTERN, ""),
    )


def standardize(text: Column) -> Column:
    """Normalize dashes, punctuation spacing and whitespace.

    Each run of the same punctuation mark is padded with a space on both sides. Each run of whitespace becomes
    a single space, or a newline between two spaces if it contained a newline.
    """
    text = _apply_replacements(text, TYPOGRAPHIC_REPLACEMENTS)
    text = regexp_replace(text, rf"([{SPACED_PUNCTUATION_CLASS}])\1*+", " $0 ")
    text = regexp_replace(text, rf"[{WHITE_SPACE_CLASS}&&[^\n]]+", " ")
    return trim(regexp_replace(text, r" ?\n[ \n]*", " \n "))


def sentences(text: Column, newline_replacement: str = "") -> Column:
    """Split text into trimmed, non-empty sentences on whitespace that follows ``.``, ``!`` or ``?``.

    Newlines are first replaced with ``newline_replacement``; by default lines are joined with no separator.
    """
    single_line = trim(replace(text, lit("\n"), lit(newline_replacement)))
    return array_remove(split(single_line, f"(?<=[.!?])[{WHITE_SPACE_CLASS}]+"), "")


def word_tokens(text: Column) -> Column:
    """Lowercase and tokenize text into letter runs, digit runs, newlines and other single non-space characters."""
    # Consuming the space before a token avoids one failed regex match attempt per word.
    token_pattern = rf" ?+(\p{{L}}+|\p{{N}}+|\n|[^{WHITE_SPACE_CLASS}])"
    return regexp_extract_all(lower(text), lit(token_pattern), 1)


def standardized_tokens(text: Column) -> Column:
    """Return the :func:`word_tokens` of :func:`standardize` output, skipping the passes that only affect spacing."""
    text = _apply_replacements(text, TYPOGRAPHIC_REPLACEMENTS)
    return word_tokens(trim(regexp_replace(text, rf"\n[{WHITE_SPACE_CLASS}]+", "\n")))


def fields(text: Column) -> Column:
    """Split ``text`` on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE_CLASS}]+"), 0)
