"""Terms of a text: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case."""

from __future__ import annotations

#: Bytes that end a term: all of ASCII but letters and digits.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_TERMS = bytes.maketrans(BREAKS + bytes(range(65, 91)), b" " * len(BREAKS) + bytes(range(97, 123)))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; a null text has none."""
    return (text or b"").translate(TO_TERMS).split()
