"""Terms of texts inside tasks: runs of letters, or of letters and digits, with A to Z lower-cased.

All characters beyond ASCII belong to terms. Terms are UTF-8 bytes.
"""

from __future__ import annotations


def _table(extra: bytes) -> bytes:
    kept = {*range(128, 256), *range(97, 123), *extra}
    return bytes(b + 32 if 65 <= b <= 90 else b if b in kept else 32 for b in range(256))


LETTERS = _table(b"")
LETTERS_AND_DIGITS = _table(b"0123456789")


def terms(text: str | None, kept: bytes = LETTERS) -> list[bytes]:
    """The terms of a text in order; ``kept`` is one of the tables above. Null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(kept).split()
