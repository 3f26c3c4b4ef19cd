"""Plain words of whole texts: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PLAIN = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in _LOWER)


def word_blocks(text: bytes | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of about ``size`` bytes of text, so that a very long one needs little memory."""
    plain = (text or b"").translate(_PLAIN)
    low = 0
    while low < len(plain):
        high = plain.find(b" ", low + size)
        high = len(plain) if high < 0 else high
        yield plain[low:high].split()
        low = high
