"""Distributed processing of wrappers too large for one task, using one row per term.

Each term is keyed by `path`, a hash of its host and the labels from the root to the term. Rows with
the same path are merged using the alignment rules, then regions are computed bottom-up. Each page
is joined to the regions of its own terms, which match those computed from the full wrapper.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from hashlib import blake2b
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.main_text import Region
from loanloom.llm.selection import join_lookup_by_size
from loanloom.llm.wrappers import WrapperInference, Term, page_wrapper
from loanloom.sources.scratch import materialize

REGION_SCHEMA = (
    "struct<tag string, seen long, fixed array<long>, landmarks array<string>,"
    " is_paragraph boolean, has_title boolean, surrounds boolean, chars long, weight double>"
)
_REGION_GROUP_FIELDS = (
    "tag",
    "seen",
    "landmarks",
    "is_paragraph",
    "has_title",
    "surrounds",
)
_REGION_SUM_FIELDS = ("chars", "weight")
_TERM_SCHEMA = "host string, path string, parent string, depth int, term string"
_ROWS_PER_BATCH = 1_000


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform(iter_batch_rows(batches))
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))

    return df.mapInArrow(map_batches, schema)


def _term_path(parent_path: str, label: str = "") -> str:
    """Hash a parent path and label into a term path. The root path is derived from the host."""
    return blake2b(f"{parent_path}/{label}".encode(), digest_size=16).hexdigest()


def _walk_terms(
    term: Term, path: str, parent_path: str | None = None, depth: int = 0
) -> Iterator[tuple[str, str | None, int, Term]]:
    """Yield `(path, parent_path, depth, term)` for each term in post-order."""
    for child in term.terms:
        yield from _walk_terms(child, _term_path(path, child.label), path, depth + 1)
    yield path, parent_path, depth, term


def _flatten_wrappers(wrappers: Iterator[tuple]) -> Iterator[tuple]:
    for host, wrapper_json in wrappers:
        for *key, term in _walk_terms(Term.from_json(wrapper_json), _term_path(host)):
            term.terms = []
            yield host, *key, term.to_json()


def _merge(terms: Iterator[tuple]) -> Iterator[tuple]:
    for key, rows in groupby(terms, itemgetter(0, 1, 2, 3)):
        inference = WrapperInference(Term.from_json(next(rows)[-1]))
        for *_, term_json in rows:
            inference.absorb(Term.from_json(term_json))
        yield *key, inference.wrapper.to_json()


def _summarise_terms(terms: Iterator[tuple]) -> Iterator[tuple]:
    for *key, term_json, children in terms:
        child_regions = [Region(fixed=(), **child) for child in children or ()]
        region = Region.around(Term.from_json(term_json), child_regions)
        region.fixed, region.landmarks = sorted(region.fixed), sorted(region.landmarks)
        yield *key, {
            name: getattr(region, name)
            for name in ("fixed", *_REGION_GROUP_FIELDS, *_REGION_SUM_FIELDS)
        }


def _aggregate_by_parent(level_df: DataFrame) -> DataFrame:
    """Collect the child regions of each parent `path` into `inner`.

    Regions with the same grouping fields are summed first, as a term may have millions of children.
    """
    return (
        level_df.select(F.col("parent").alias("path"), "region.*")
        .groupBy("path", *_REGION_GROUP_FIELDS)
        .agg(*(F.sum(name).alias(name) for name in _REGION_SUM_FIELDS))
        .groupBy("path")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_REGION_GROUP_FIELDS, *_REGION_SUM_FIELDS))
            ).alias("inner")
        )
    )


def compute_term_regions(wrappers: DataFrame) -> DataFrame:
    """Compute the `region` per `host` and `path` from all partial wrappers of one or more hosts."""
    terms_df = _map_rows(
        wrappers.select("host", "wrapper"), _flatten_wrappers, _TERM_SCHEMA
    )
    terms_df = terms_df.repartition("path").sortWithinPartitions("depth", "path")
    terms_df = materialize(_map_rows(terms_df, _merge, _TERM_SCHEMA), "terms")
    level_dfs = []
    schema = f"host string, path string, parent string, region {REGION_SCHEMA}"
    for depth in range(terms_df.agg(F.max("depth")).first()[0], -1, -1):
        level_df = terms_df.where(F.col("depth") == depth)
        if level_dfs:
            level_df = level_df.join(
                _aggregate_by_parent(level_dfs[-1]), "path", "left"
            )
        else:
            level_df = level_df.withColumn("inner", F.lit(None))
        level_df = level_df.select("host", "path", "parent", "term", "inner")
        level_dfs.append(
            materialize(_map_rows(level_df, _summarise_terms, schema), "regions")
        )
    return reduce(lambda acc, df: acc.unionByName(df), level_dfs).drop("parent")


def _page_paths(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, host, html in pages:
        for path, *_ in _walk_terms(page_wrapper(html), _term_path(host)):
            yield page_id, path


def with_regions(pages: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add a `regions` column: a JSON map from path to region for the terms on each page.

    `pages` must have `host` and `html` columns.
    """
    pages = pages.withColumn("page", F.sha2(F.concat_ws("/", "host", "html"), 256))
    paths_df = _map_rows(
        pages.select("page", "host", "html"), _page_paths, "page string, path string"
    )
    matched_df = join_lookup_by_size(
        materialize(paths_df.distinct(), "paths"),
        regions_df.select("path", "region"),
        "path",
    )
    regions_json = F.to_json(
        F.map_from_entries(F.collect_list(F.struct("path", "region")))
    )
    page_regions_df = materialize(
        matched_df.groupBy("page").agg(regions_json.alias("regions")), "page_regions"
    )
    return join_lookup_by_size(pages, page_regions_df, "page", "left").drop("page")


def build_region_tree(host: str, page: Term, regions: Mapping[str, dict]) -> Region:
    """Build a page's region tree from the mapping produced by `with_regions`."""

    def build_subtree(term: Term, path: str) -> Region:
        children = ((child, _term_path(path, child.label)) for child in term.terms)
        parts = {
            child.label: build_subtree(child, child_path)
            for child, child_path in children
            if child_path in regions
        }
        return Region(**regions[path], parts=parts)

    return build_subtree(page, _term_path(host))
