"""Guardrails that check questions and answers for prompt injection and credential leaks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, length, lit, when

from tickloom.functions.numeric import ColumnOrName, as_column
from tickloom.functions.text import is_blank

# Blocked patterns by name: instruction overrides, requests for secrets and credential keywords.
BLOCKED_PATTERNS = {
    "override": r"ignore (all )?(previous|prior) instructions",
    "disclosure": r"reveal .*secret",
    "credential": r"api[_ -]?key|token|password",
}
MAX_QUESTION_CHARS = 2_000

# Unicode-aware, case-insensitive matching; a dot matches any character except a line feed.
_REGEX_FLAGS = "(?iud)"


@dataclass(frozen=True)
class Guardrails:
    """Patterns blocked anywhere in a question or answer, and the maximum question length."""

    patterns: Mapping[str, str] = field(default_factory=BLOCKED_PATTERNS.copy)
    max_chars: int = MAX_QUESTION_CHARS

    def matches(self, text: ColumnOrName) -> Column:
        """Return the names of the patterns that match ``text``, in definition order."""
        text = as_column(text)
        match_exprs = [
            when(text.rlike(_REGEX_FLAGS + pattern), name)
            for name, pattern in self.patterns.items()
        ]
        return array_compact(array(*match_exprs).cast("array<string>"))

    def blocks(self, text: ColumnOrName) -> Column:
        """Return whether ``text`` matches any blocked pattern. Used to validate answers."""
        combined_pattern = "|".join(
            f"(?:{pattern})" for pattern in self.patterns.values()
        )
        return (
            as_column(text).rlike(_REGEX_FLAGS + combined_pattern)
            if combined_pattern
            else lit(False)
        )

    def reject_reason(self, question: ColumnOrName) -> Column:
        """Return a question's rejection reason (``blank``, ``too_long`` or ``blocked``), or null if accepted."""
        return (
            when(is_blank(question), "blank")
            .when(length(question) > self.max_chars, "too_long")
            .when(self.blocks(question), "blocked")
        )
