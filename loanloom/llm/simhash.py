"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import map_texts, split_words
from loanloom.llm.corpus import row_key
from loanloom.llm.pivots import CELL_SIZE, build_spanning_edges
from loanloom.llm.selection import mark_canonical_rows, filter_kept_rows
from loanloom.operators.graph import connected_components
from loanloom.operators.skew import salted_join
from loanloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _count_set_bits(hashes: np.ndarray, doc_idx: np.ndarray, texts: int) -> np.ndarray:
    """Count, for each text and each of the 64 bit positions, the hashes with that bit set."""
    octets = hashes.view(np.uint8).reshape(-1, 8).T
    bin_offsets = doc_idx * 256
    histograms = [
        np.bincount(bin_offsets + octet, minlength=texts * 256) for octet in octets
    ]
    bit_table = _BYTE_TO_BITS.astype(float)
    return np.hstack(
        [hist.reshape(texts, 256).astype(float) @ bit_table for hist in histograms]
    )


def _fingerprint_chunk(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    doc_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    skipped_words = np.cumsum(words.counts - shingle_counts) - (
        words.counts - shingle_counts
    )
    first_word_idx = np.arange(len(doc_idx)) + skipped_words[doc_idx]
    starts = words.offsets[first_word_idx]
    stops = words.offsets[first_word_idx + np.minimum(words.counts, width)[doc_idx]] - 1

    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 64))
    for offset in range(0, len(doc_idx), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts += _count_set_bits(
            np.fromiter(hashes, "<u8", len(shingles)), doc_idx[batch], len(texts)
        )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return [majority_bits.view("<i8").ravel()]


def fingerprints(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `row_key` and its 64-bit SimHash fingerprint as `bits`.

    ASCII letters are lowercased, and each shingle of `shingle_size` words is joined with spaces and
    hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes. Text
    with fewer words forms a single shingle. Text that is null or has no words has fingerprint zero.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_chunk, width=shingle_size)
    return map_texts(
        docs.select(row_key(), "text"), fingerprint_fn, "bits long", ["row_key"]
    )


def _as_hex(col_name: str) -> Column:
    return F.lpad(F.lower(F.hex(col_name)), 16, "0")


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, `fingerprint` (16 hex digits), `component_id` (the group's smallest id),
    `group_size`, `kept` and `row_key` for every row. Fingerprints are deduplicated before the
    search. Texts without words form one group. Exactly one row per group is kept, even among
    duplicate rows, with null ids ordered last. Other columns are ignored, and empty input returns
    no rows.
    """
    simhash_df = materialize(fingerprints(docs, shingle_size), "fingerprints")
    pairs_df = build_spanning_edges(
        simhash_df.select("bits").distinct(), max_distance, cell_size
    )
    edges_df = pairs_df.select(
        _as_hex("src").alias("src"), _as_hex("dst").alias("dst")
    ).distinct()
    components_df = connected_components(materialize(edges_df, "links")).toDF(
        "fingerprint", "component"
    )

    keyed_df = simhash_df.select(
        "row_key", "row_key.doc_id", _as_hex("bits").alias("fingerprint")
    )
    members_df = salted_join(keyed_df, components_df, "fingerprint", "left")
    members_df = members_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups_df = mark_canonical_rows(members_df, "component").withColumnRenamed(
        "keep_id", "component_id"
    )
    return groups_df.select(
        "doc_id", "fingerprint", "component_id", "group_size", "kept", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the canonical row of each `find_near_duplicates` group, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )
