"""Words of a text as bytes: runs of ASCII letters and digits and of all other non-ASCII characters."""

from __future__ import annotations

# Bytes outside words become spaces, A-Z become a-z.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()
