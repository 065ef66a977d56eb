"""A pre-tokenisation regex that classifies letters and digits the same way as tiktoken.

The ``regex`` package may support a newer Unicode version. tiktoken treats the newer letters as
punctuation, so text containing them must be split the same way to produce identical token ids.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

LETTERS_AND_DIGITS = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class SplitPattern:
    """The ``source`` regex, with ``unassigned`` characters excluded from its Unicode properties."""

    source: str
    unassigned: str | None = None

    def compiled_for(self, texts: pa.Array) -> regex.Pattern:
        """Compile the pattern, using the slower restricted form only if ``texts`` require it."""
        if (
            self.unassigned
            and pc.any(pc.match_substring_regex(texts, self.unassigned)).as_py()
        ):
            restricted = regex.sub(
                r"\\p\{\w+\}", rf"[\g<0>--{self.unassigned}]", self.source
            )
            return regex.compile(restricted, regex.VERSION1)
        return regex.compile(self.source)


@functools.cache
def unknown_to_tiktoken() -> str | None:
    """Return a character class of the letters and digits only ``regex`` recognises, or None."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding drops any characters its pattern doesn't match.
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=LETTERS_AND_DIGITS,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    regex_chars = "".join(regex.findall(f"{LETTERS_AND_DIGITS}+", all_chars))
    code_points = sorted(
        map(
            ord,
            set(regex_chars)
            - set(encoding.decode(encoding.encode_ordinary(regex_chars))),
        )
    )
    if not code_points:
        return None
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
