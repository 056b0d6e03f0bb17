import numpy as np
import pytest

from loanloom.llm.token_counts import list_token_files, scan_token_files
from tests.llm.samples import with_conflicting_columns
from tests.support import to_sorted_tuples

EOS_TOKEN_ID = 0x0101
TOKEN_FILES = {
    "random.bin": np.random.default_rng(1)
    .choice([EOS_TOKEN_ID, 1, 256, 7, 7, 7], 400)
    .tolist(),
    "one long document.bin": [5] * 1000 + [EOS_TOKEN_ID],
    "unterminated.bin": [EOS_TOKEN_ID, 1, 2, EOS_TOKEN_ID, EOS_TOKEN_ID, 3, 4],
    "only separators.gz": [EOS_TOKEN_ID] * 14,
    "nested/no separator.bin": [9] * 21,
    "empty.bin": [],
}


def reference_document_spans(name: str, tokens: list[int]) -> list[tuple]:
    spans, start = [], 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            spans.append((name, len(spans), start, offset - start, True))
            start = offset + 1
    return spans + [(name, len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


def listing(spark, rows):
    return spark.createDataFrame(rows, "file_path string, size_bytes long")


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1 << 20)]
)
def test_scan_matches_sequential_read_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    (tmp_path / "nested").mkdir()
    sizes = [
        (name, (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes()))
        for name, tokens in TOKEN_FILES.items()
    ]
    assert set(to_sorted_tuples(list_token_files(spark, str(tmp_path), "*"))) | {
        sizes[-1]
    } == set(sizes)
    files_df = with_conflicting_columns(
        listing(spark, [*sizes, sizes[0], (None, 4), ("unsized", None)])
    )
    spans_df = scan_token_files(
        str(tmp_path), files_df, EOS_TOKEN_ID, dtype, block_tokens
    )
    assert to_sorted_tuples(spans_df) == sorted(
        row for file in TOKEN_FILES.items() for row in reference_document_spans(*file)
    )


def test_scan_raises_on_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"\1\1\1")
    with pytest.raises(Exception, match="torn.bin ends in the middle of a token"):
        scan_token_files(str(tmp_path), listing(spark, [("torn.bin", 3)]), EOS_TOKEN_ID)


def test_scan_handles_empty_listing_and_rejects_out_of_range_eos_token(spark, tmp_path):
    assert (
        to_sorted_tuples(
            scan_token_files(str(tmp_path), listing(spark, []), EOS_TOKEN_ID)
        )
        == []
    )
    with pytest.raises(ValueError):
        scan_token_files(str(tmp_path), listing(spark, []), 70_000)
