"""Unicode-aware text expressions. Spark's built-in ``trim`` only handles the ASCII space."""

from __future__ import annotations

import unicodedata
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicstats.functions.guarded import guarded_text_udf

# The characters with the Unicode White_Space property, which is what ``(?U)\s`` matches on the JVM.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, such as line breaks and the full-width space."""
    # The lookbehind prevents a long inner run of whitespace from being rescanned at every position.
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only. Never returns null."""
    text = F.col(text) if isinstance(text, str) else text
    # Skip the regex for most texts, which start with printable ASCII or a code point above all whitespace.
    starts_with_non_whitespace = text.between("!", "~") | (
        text >= chr(ord(WHITE_SPACE[-1]) + 1)
    )
    return ~F.coalesce(starts_with_non_whitespace | text.rlike(r"(?U)\S"), F.lit(False))


def normalize_for_comparison(text: Column | str) -> Column:
    """Lowercase the text and remove all whitespace, so comparisons ignore case and spacing."""
    return F.regexp_replace(F.lower(text), r"(?U)\s+", "")


def normalized(text: Column | str) -> Column:
    """Apply Unicode NFKC normalisation, which Spark has no built-in for, then lowercase. Null becomes ``''``."""
    return F.lower(
        F.coalesce(
            guarded_text_udf(partial(unicodedata.normalize, "NFKC"))(text), F.lit("")
        )
    )


def bigrams(text: Column | str) -> Column:
    """Extract all pairs of adjacent code points. Used instead of words because Japanese has no spaces."""
    return F.regexp_extract_all(text, F.lit(r"(?s)(?=(..))."), 1)


def quoted(*parts: str) -> str:
    """Build a qualified SQL identifier, quoted to allow Japanese text, punctuation and leading digits."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
