"""Exact full-text counts and the ratios used as text quality metrics."""

import unicodedata
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import from_byte_buffer, map_texts, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_marks",
)

_BLANK, _SYMBOL, _CAPITAL, _DIGIT, _MARK, _OTHER = range(6)


def _character_kinds() -> np.ndarray:
    """Build a character class lookup table for the first two Unicode planes.

    The last entry also applies to all higher code points.
    """
    kind_by_category = {
        "Lu": _CAPITAL,
        "Lt": _CAPITAL,
        "Nd": _DIGIT,
        "P": _MARK,
        "S": _MARK,
    }
    categories = (
        unicodedata.category(chr(code_point)) for code_point in range(0x20000)
    )
    kinds = [
        kind_by_category.get(name, kind_by_category.get(name[0], _OTHER))
        for name in categories
    ]
    kinds = np.array(kinds, np.uint8)
    kinds[list(b" \t\n\v\f\r")] = _BLANK
    kinds[list(SYMBOLS.encode())] = _SYMBOL
    return kinds


def _character_counts(texts: pa.Array, kinds: np.ndarray) -> list[np.ndarray]:
    counts = np.empty((_OTHER + 1, len(texts)), np.int64)
    for text_index, text in enumerate(texts.to_pylist()):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        counts[:, text_index] = np.bincount(
            kinds.take(code_points, mode="clip"), minlength=_OTHER + 1
        )
    return [counts[_SYMBOL:].sum(axis=0), *counts[_SYMBOL:_OTHER]]


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    text_indices = words.owners()
    word_ids = (
        from_byte_buffer(words.data, words.offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    base = len(text_indices) + 1
    # Ids are scoped to each text, so an n-gram spanning two texts never matches another n-gram.
    ngram_ids, distinct_keys = pd.factorize(text_indices * base + word_ids)
    width = 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        ngram_ids = pd.factorize(ngram_ids[:-step] * base + ngram_ids[step:])[0]
        width = width + step
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    repeat_mask = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        repeat_mask[repeat_starts + offset] = True
    count_per_text = partial(np.bincount, minlength=len(texts))
    return [
        words.counts,
        count_per_text(distinct_keys // base),
        count_per_text(text_indices[repeat_mask]),
    ]


def _line_counts(texts: pa.Array) -> list[np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank]
    line_ids = lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    is_duplicate = pd.Index(text_indices * len(lines) + line_ids).duplicated()
    return [
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[is_duplicate])
    ]


def _count_chunk(texts: pa.Array, kinds: np.ndarray) -> list[np.ndarray]:
    texts = texts.fill_null("")
    return [
        *_word_counts(texts),
        *_line_counts(texts),
        *_character_counts(texts, kinds),
    ]


def text_counts(docs_df: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the `keep` columns and `COUNT_COLUMNS` for each full text. Null texts get zero counts.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text.
    Blank lines are ignored, and `n_dup_lines` counts lines that duplicate an earlier line.
    `n_marks` counts punctuation and symbol characters not in `SYMBOLS`.
    """
    compute_counts = partial(_count_chunk, kinds=_character_kinds())
    return map_texts(
        docs_df,
        compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        keep,
    )


def text_ratios() -> dict[str, Column]:
    """Return named ratio expressions over `COUNT_COLUMNS`. All are 0 for a text with no words."""
    ratio_specs = {
        "word_length": ("word_chars", "n_words"),
        "line_length": ("n_words", "n_lines"),
        "distinct_share": ("n_distinct_words", "n_words"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "mark_share": ("n_marks", "word_chars"),
    }
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in ratio_specs.items()
    }
