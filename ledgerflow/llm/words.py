"""Words of a text as byte strings, cut in one pass of C code."""

from __future__ import annotations

# A-Z become a-z, and ASCII characters that are neither letters nor digits become spaces.
WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_TABLE).split() if text else []
