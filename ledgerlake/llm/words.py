"""Word sequences as column expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: str) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(F.col(text))
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _between(upper_case: bool) -> str:
    """Pattern of the ASCII characters between words, each named by itself: the
    matcher looks such a class up in a table instead of comparing ranges."""
    inside = "0123456789" + _LOWER + (_UPPER if upper_case else "")
    return "[" + "".join(f"\\x{c:02X}" for c in range(128) if chr(c) not in inside) + "]+"


def words(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; none for a null text."""
    found = F.array_remove(F.split(lower_ascii(text), _between(False)), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def count_words(text: str) -> Column:
    """How many words ``words`` finds."""
    found = F.size(F.array_remove(F.split(text, _between(True)), ""))
    return F.when(F.col(text).isNull(), 0).otherwise(found).cast("long")


def gram_hashes(word_hashes: str, size: int) -> Column:
    """Hashes of every ``size`` consecutive words; empty for shorter sequences."""
    members = ", ".join(f"{word_hashes}[i + {j}]" for j in range(size))
    return F.expr(f"if(size({word_hashes}) >= {size}, transform(sequence(0, size({word_hashes}) - {size}), "
                  f"i -> xxhash64({members})), cast(array() as array<bigint>))")


def word_hashes(array: str) -> Column:
    return F.transform(array, lambda w: F.xxhash64(w))
