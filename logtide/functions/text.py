"""Text handling: lenient UTF-8 decoding, whitespace stripping and word splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$"

# Runs of well-formed UTF-8 sequences (group 1), or any other byte from 0x80 on.
_WELL_FORMED_OR_BYTE = (
    r"((?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|\xED[\x80-\x9F][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})++)|[\x80-\xFF]")

# A word for search is a maximal run of Unicode letters or decimal digits.
WORD_CHARS = r"\p{L}\p{Nd}"
NON_WORD_SPLIT = rf"[^{WORD_CHARS}]+"


def decode_utf8_lenient(binary: Column) -> Column:
    """Bytes to text as UTF-8, dropping undecodable bytes and changing nothing else.

    The bytes of an invalid text are read as one letter each, so that a pattern can
    keep the well-formed sequences and drop every other byte.
    """
    letters = F.regexp_replace(F.decode(binary, "ISO-8859-1"), _WELL_FORMED_OR_BYTE, "$1")
    return F.when(F.is_valid_utf8(binary), binary.cast("string")).otherwise(F.encode(letters, "ISO-8859-1").cast("string"))


def strip_ws(text: Column) -> Column:
    """Remove surrounding whitespace (tabs, CR, Unicode spaces), like ``str.strip()``."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def lower_words(text: Column) -> Column:
    """Lower-cased words of a text: split at every character that is not a letter or digit."""
    return F.filter(F.split(F.lower(text), NON_WORD_SPLIT), lambda w: w != F.lit(""))


def mask_numeric_tokens(text: Column, mask: str = "<*>") -> Column:
    """Replace every letter/digit token that holds a digit with ``mask``; keep the rest."""
    return F.regexp_replace(text, rf"[{WORD_CHARS}]*\p{{Nd}}[{WORD_CHARS}]*", mask)
