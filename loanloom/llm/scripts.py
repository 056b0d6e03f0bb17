"""Detection of the Unicode scripts, such as Latin or Cyrillic, used in a text."""

import re
import unicodedata
from collections import Counter
from functools import lru_cache

import numpy as np


@lru_cache(1 << 15)
def _get_script(point: int) -> str | None:
    """Return the first word of an NFKC-normalized letter's Unicode name; None for non-letters."""
    if not (char := chr(point)).isalpha():
        return None
    normalized = next(filter(str.isalpha, unicodedata.normalize("NFKC", char)), char)
    return re.split("[ -]", unicodedata.name(normalized, "UNNAMED"))[0]


def script_proportions(text: str) -> dict[str, float]:
    """Return the fraction of letters in each script, computed over the full text."""
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    script_counts = Counter()
    code_points = np.flatnonzero(counts > 0)
    for script, count in zip(
        map(_get_script, code_points.tolist()), counts[code_points].tolist()
    ):
        if script:
            script_counts[script] += count
    total = script_counts.total()
    return {script: count / total for script, count in script_counts.items()}
