"""Extract the main text of web pages using wrappers (templates) inferred from each host's pages.

Each task infers wrappers from its own partition, so inference shuffles no HTML. The partial
wrappers are merged in two stages to avoid skew from hosts that appear in every partition.

A wrapper that exceeds the term limit is flushed as `full`, and a new one is started. That host's
wrappers are then merged as a table of terms, so no task holds them all and no term is lost.
"""

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.main_text import Extractor, extract_article_text
from loanloom.llm.selection import join_lookup_by_size
from loanloom.llm.term_rows import (
    REGION_SCHEMA,
    iter_batch_rows,
    build_region_tree,
    compute_term_regions,
    with_regions,
)
from loanloom.llm.wrappers import WrapperInference, Term, page_wrapper
from loanloom.sources.scratch import materialize

_WRAPPER_SCHEMA = "host string, wrapper string, full boolean"
_MAX_CACHED_HOSTS = 500
_MAX_WRAPPER_TERMS = 5_000
_MERGE_SLICES = 256


def _extract_host() -> Column:
    """Extract the lowercase host from `url`, or an empty string if there is none."""
    host = F.regexp_extract(
        "url", r"^\s*(?:(?:[^:/?#]+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.make_valid_utf8(F.lower(host)), F.lit("")).alias("host")


def _utf8_html() -> Column:
    return F.coalesce(F.make_valid_utf8("html"), F.lit("")).alias("html")


def _exceeds_term_limit(inference: WrapperInference) -> bool:
    return inference.size() > _MAX_WRAPPER_TERMS


def _serialise_wrapper(host: str, inference: WrapperInference) -> pa.RecordBatch:
    wrapper_json = inference.wrapper.to_json()
    return pa.record_batch(
        {
            "host": [host],
            "wrapper": [wrapper_json],
            "full": [_exceeds_term_limit(inference)],
        }
    )


def _merge_wrapper(
    inference: WrapperInference | None, wrapper: Term
) -> WrapperInference:
    if inference is None:
        return WrapperInference(wrapper)
    inference.absorb(wrapper)
    return inference


def _infer_partition_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Infer partial wrappers per host, flushing the least recently used when the cache is full."""
    host_cache: dict[str, WrapperInference] = {}
    for host, html in iter_batch_rows(batches):
        host_cache[host] = _merge_wrapper(
            host_cache.pop(host, None), page_wrapper(html)
        )
        if _exceeds_term_limit(host_cache[host]):
            yield _serialise_wrapper(host, host_cache.pop(host))
        elif len(host_cache) > _MAX_CACHED_HOSTS:
            yield _serialise_wrapper(
                lru_host := next(iter(host_cache)), host_cache.pop(lru_host)
            )
    yield from (_serialise_wrapper(*item) for item in host_cache.items())


def _merge_partition_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for host, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
        inference = None
        for _, wrapper_json, is_full in rows:
            if is_full:
                yield pa.record_batch(
                    {"host": [host], "wrapper": [wrapper_json], "full": [is_full]}
                )
            elif _exceeds_term_limit(
                inference := _merge_wrapper(inference, Term.from_json(wrapper_json))
            ):
                yield _serialise_wrapper(host, inference)
                inference = None
        if inference:
            yield _serialise_wrapper(host, inference)


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Infer and materialize the `wrapper` of each `host`, as JSON readable by `Term.from_json`.

    A host that exceeds the term limit instead gets one row per term, with its `path` and `region`.
    """
    host_pages_df = pages_df.select(_extract_host(), _utf8_html()).filter(
        F.col("host") != ""
    )
    wrappers_df = host_pages_df.mapInArrow(_infer_partition_wrappers, _WRAPPER_SCHEMA)
    wrapper_hash = F.xxhash64("wrapper")
    for num_salts in (_MERGE_SLICES, 1):
        # Full wrappers pass through unmerged, so they don't need to be co-located by host.
        salt = F.when(F.col("full"), wrapper_hash).otherwise(
            F.pmod(wrapper_hash, F.lit(num_salts))
        )
        partitioned_df = wrappers_df.repartition("host", salt).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers_df = partitioned_df.mapInArrow(
            _merge_partition_wrappers, _WRAPPER_SCHEMA
        )
    wrappers_df = materialize(wrappers_df, "wrappers")
    null_term_columns = {
        "path": F.lit(None).cast("string"),
        "region": F.lit(None).cast(REGION_SCHEMA),
    }
    json_wrappers_df = wrappers_df.drop("full").withColumns(null_term_columns)
    oversized_df = wrappers_df.filter(F.col("full"))
    if oversized_df.isEmpty():
        return json_wrappers_df
    large_hosts_df = materialize(oversized_df.select("host").distinct(), "large_hosts")
    regions_df = compute_term_regions(
        join_lookup_by_size(wrappers_df, large_hosts_df, "host", "semi")
    )
    json_wrappers_df = join_lookup_by_size(
        json_wrappers_df, large_hosts_df, "host", "anti"
    )
    return materialize(
        json_wrappers_df.unionByName(regions_df, allowMissingColumns=True), "wrappers"
    )


def _with_wrappers(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Add the `wrapper` of each page's host or, for a large host, the page's own `regions`."""
    json_wrappers_df = wrappers_df.filter(F.col("wrapper").isNotNull()).select(
        "host", "wrapper"
    )
    json_wrappers_df = json_wrappers_df.withColumn(
        "regions", F.lit(None).cast("string")
    )
    regions_df = wrappers_df.filter(F.col("wrapper").isNull())
    if regions_df.isEmpty():
        return join_lookup_by_size(pages_df, json_wrappers_df, "host", "left")
    large_hosts_df = materialize(regions_df.select("host").distinct(), "large_hosts")
    small_host_pages_df = join_lookup_by_size(
        join_lookup_by_size(pages_df, large_hosts_df, "host", "anti"),
        json_wrappers_df,
        "host",
        "left",
    )
    large_host_pages_df = with_regions(
        join_lookup_by_size(pages_df, large_hosts_df, "host", "semi"), regions_df
    )
    return small_host_pages_df.unionByName(
        large_host_pages_df, allowMissingColumns=True
    )


def _extract_partition_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_MAX_CACHED_HOSTS)
    def get_extractor(wrapper_json: str | None) -> Extractor:
        return Extractor(Term.from_json(wrapper_json) if wrapper_json else None)

    def extract_text(
        host: str, html: str, wrapper_json: str | None, regions_json: str | None
    ) -> str:
        page = page_wrapper(html)
        if regions_json:
            return extract_article_text(
                build_region_tree(host, page, json.loads(regions_json)), page
            )
        return get_extractor(wrapper_json).main_text(page)

    for batch in batches:
        rows = iter_batch_rows([batch.select(["host", "html", "wrapper", "regions"])])
        texts = [extract_text(*row) for row in rows]
        yield pa.record_batch(
            {"row": batch["row"], "text": pa.array(texts, pa.string())}
        )


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    keep_columns: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the article from each page's full `html`; return `keep_columns`, `text` and `n_chars`.

    Wrappers are inferred from `pages_df` unless `wrappers_df` from an earlier crawl is provided. A
    page with a null `url` or an unknown host is used as its own wrapper. Null or empty HTML, or a
    page without an article, yields an empty string. Duplicate rows are all extracted, and duplicate
    articles are not mistaken for template content. Kept columns named `text` or `n_chars` are
    overwritten, and empty input returns no rows.
    """
    wrappers_df = infer_wrappers(pages_df) if wrappers_df is None else wrappers_df
    input_df = pages_df.select(
        F.struct(*keep_columns).alias("row"), _extract_host(), _utf8_html()
    )
    output_schema = input_df.select(
        "row", F.lit(None).cast("string").alias("text")
    ).schema
    extracted_df = _with_wrappers(input_df, wrappers_df).mapInArrow(
        _extract_partition_texts, output_schema
    )
    text_length = F.length("text").cast("long")
    output_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", text_length)
    )
    return extracted_df.select(output_row.alias("row")).select("row.*")
