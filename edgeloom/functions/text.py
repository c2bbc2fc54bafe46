"""Text that any tool can store."""

from __future__ import annotations


def whole_text(text: str) -> str:
    """``text`` with U+FFFD for each half of a surrogate pair that lacks the other half. JSON may hold such halves, UTF-8 can't."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
