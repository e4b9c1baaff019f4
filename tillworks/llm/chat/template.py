"""Chat template helpers for delimiting turns, escaping markers and parsing formatted conversations.

Escaping doubles backslashes and inserts one after the first character of any marker in a text or role.
Every unescaped marker therefore comes from the template, so user input cannot inject a turn.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM, ASSISTANT = "system", "assistant"

# Opening and closing markers for each role. A newline follows the closing marker.
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# For any other role, the first two markers enclose the role name and the third closes the turn.
FALLBACK_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")

_ALL_MARKERS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
]
_MARKER_PATTERN = "|".join(map(re.escape, _ALL_MARKERS))
_ROLE_BY_OPENING_MARKER = {
    opening_marker: role for role, (opening_marker, _) in ROLE_MARKERS.items()
}


def escape_markers(text: Column) -> Column:
    """Escape backslashes and template markers in the text."""
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), f"(?={_MARKER_PATTERN}).", r"$0\\"
    )


def unescape_markers(text: str) -> str:
    """Reverse the escaping applied by `escape_markers`."""
    return re.sub(r"\\(.)", r"\1", text)


def opening(role: Column) -> Column:
    """Return the prefix that opens a turn for the given role."""
    fallback_prefix = F.concat(
        F.lit(FALLBACK_MARKERS[0]), escape_markers(role), F.lit(FALLBACK_MARKERS[1])
    )
    return F.coalesce(
        *(F.when(role == name, markers[0]) for name, markers in ROLE_MARKERS.items()),
        fallback_prefix,
    )


def turn_suffix(role: Column) -> Column:
    """Return the closing marker and trailing newline for the given role."""
    known_suffixes = (
        F.when(role == name, f"{markers[1]}\n")
        for name, markers in ROLE_MARKERS.items()
    )
    return F.coalesce(*known_suffixes, F.lit(f"{FALLBACK_MARKERS[2]}\n"))


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    parts = re.split(f"({_MARKER_PATTERN})", formatted_text)
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape_markers(after)
        elif marker == FALLBACK_MARKERS[1]:
            yield unescape_markers(before), unescape_markers(after)
