"""String normalization for comparisons, and string formatting for reports."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    char_length,
    collate,
    concat,
    get,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    translate,
    when,
)

# Combining diacritical marks, and the code point range covering all letters precomposed with them.
_COMBINING_MARKS_PATTERN = r"[\u0300-\u036f]"
_ALPHABET_CODE_POINTS = range(0xC0, 0x2000)


@cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase letter to its base letter."""
    lowercase = (
        letter for letter in map(chr, _ALPHABET_CODE_POINTS) if letter.islower()
    )
    base_letters = {
        letter: re.sub(
            _COMBINING_MARKS_PATTERN, "", unicodedata.normalize("NFD", letter)
        )
        for letter in lowercase
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base not in (letter, "")
    } | {"ς": "σ"}


def text_key(text: Column | str) -> Column:
    """Return a comparison key that ignores case, accents and trailing spaces.

    Handles both precomposed and decomposed accents. Leading spaces are significant. The key is a
    plain string because Spark can hash it; collated keys must be sorted, which is far slower.
    """
    unaccent_map = _build_unaccent_map()
    lower = F.lower(rtrim(text))
    stripped = regexp_replace(lower, _COMBINING_MARKS_PATTERN, "")
    unaccented = translate(
        stripped, "".join(unaccent_map), "".join(unaccent_map.values())
    )
    return when(octet_length(text) == char_length(text), lower).otherwise(unaccented)


def collation_key(text: Column | str) -> Column:
    """Apply the Unicode Collation Algorithm at primary strength, ignoring trailing spaces.

    Besides case and accents, this ignores character width and equates "ß" with "ss" and ligatures
    with their letters. Other spaces and punctuation are significant. No locale tailoring applies.
    """
    return collate(text, "UNICODE_CI_AI_RTRIM")


def unique_key(text: Column | str, collated: bool = False) -> Column:
    """Return the key for uniqueness checks: `collation_key` if `collated`, else `text_key`."""
    return collation_key(text) if collated else text_key(text)


def match_enum_value(text: Column, enum_values: Sequence[str]) -> Column:
    """Return the enum value matching `text`, or null. Each value must equal its own `text_key`."""
    values = lit(list(enum_values))
    normalized_match = get(
        values, array_position(values, text_key(text)).cast("int") - 1
    )
    return when(text.isin(*enum_values), text).otherwise(normalized_match)


def is_invalid_enum(text: Column, enum_values: Sequence[str]) -> Column:
    """Check whether the text matches no enum value. Null counts as missing, not invalid."""
    return text.isNotNull() & match_enum_value(text, enum_values).isNull()


def full_name() -> Column:
    """Concatenate `first_name` and `last_name` with a space; null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def phone_digits(phone: Column | str) -> Column:
    """Strip everything except ASCII digits from a phone number."""
    return regexp_replace(phone, "[^0-9]", "")


def check_status(condition: Column, pass_label: str = "OK") -> Column:
    """Return `pass_label` if the condition is true, or "FAIL" if it is false or null."""
    return when(condition, pass_label).otherwise("FAIL")
