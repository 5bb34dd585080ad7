"""Extract the main text of web pages using per-host voting.

Scoring a page in isolation picks the wrong element when a short article has long comments. Pages on
the same host share templates, so each page votes for the tag-and-class path of its best container
and is then extracted using its host's preferred path. Pages are parsed once; voting and extraction
use built-in Spark functions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    exists,
    flatten,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    zeroifnull,
)

from chartmill.errors import ConfigurationError
from chartmill.llm.batches import python_values, sliced_udf
from chartmill.llm.corpus import (
    wrap_in_struct,
    read_table,
    unwrap_struct,
    sanitize_text,
)
from chartmill.llm.html_blocks import parse_page
from chartmill.llm.intermediate import Intermediate
from chartmill.operators.joins import lookup, size_aware_lookup

# To qualify, a path needs both this many votes and this share of its host's votes.
MIN_VOTES = 2
MIN_SHARE = 0.1

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_BLOCK_FIELDS = {"text": pa.string(), "furniture": pa.int32(), "title_of": pa.string()}
_CONTAINER_FIELDS = {
    "path": pa.string(),
    "kin": pa.string(),
    "score": pa.float64(),
    "furniture": pa.int32(),
    "first": pa.int32(),
    "size": pa.int32(),
}
_PAGE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
        "containers": pa.list_(pa.struct(_CONTAINER_FIELDS)),
    }
)


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Replace ``html`` with the main ``text``, its ``n_chars`` and its container's ``path``.

    Boilerplate (menus, headers, footers, sidebars, notices, ads, forms and comments) is removed.
    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines. A page that has none of its host's qualifying paths, or no host in its
    ``url``, falls back to its own best container. Ties go to the higher score, then greater path.

    Null or empty HTML yields empty text and a null path. If the selected container is empty, the
    page is treated as having no article, regardless of surrounding content. Pages without text do
    not vote. Pages are never truncated, and duplicate rows each vote and are each extracted.
    """
    if not 0 < min_share <= 1:
        raise ConfigurationError("The share of votes must be above 0 and at most 1.")
    parse_udf = sliced_udf(_parse_pages, _PAGE_TYPE)
    parsed = Intermediate(
        wrap_in_struct(
            pages, host=extract_host(col("url")), page=parse_udf(sanitize_text("html"))
        )
        .withColumn("row", col("row").dropFields("html"))
        .select("row", "host", "page.*"),
        compression="zstd",
    ).rows
    with_votes = size_aware_lookup(
        parsed, _count_path_votes(parsed, min_votes, min_share), ["host"]
    )
    extracted = (
        with_votes.withColumn("best", _select_best_container(col("votes")))
        .select("row", "best.path", _assemble_main_text().alias("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )
    return unwrap_struct(extracted, "text", "n_chars", "path")


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array([parse_page(html) for html in python_values(pages)], _PAGE_TYPE)


def _count_path_votes(parsed: DataFrame, min_votes: int, min_share: float) -> DataFrame:
    """Return each host's ``votes`` by qualifying path, with at most 1 / ``min_share`` entries."""
    selected = parsed.dropna(subset="host").select(
        "host", _select_best_container().alias("best")
    )
    path = when(col("best.score") > 0, col("best.path"))
    page_votes = selected.select("host", path.alias("path"))
    vote_counts = (
        page_votes.groupBy("host", "path").count().where(col("path").isNotNull())
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("count").alias("turnout"))
    return (
        lookup(vote_counts, host_totals, ["host"])
        .where(col("count") >= greatest(lit(min_votes), col("turnout") * min_share))
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("path", "count"))).alias("votes"))
    )


def _select_best_container(votes: Column | None = None) -> Column:
    def build_sort_key(container: Column) -> Column:
        vote_count = lit(0) if votes is None else zeroifnull(votes[container.path])
        return struct(vote_count, container.score, container.alias("container"))

    return array_max(transform("containers", build_sort_key)).container


def _assemble_main_text() -> Column:
    """Concatenate the blocks of all containers with the same ``path`` and ``kin`` as ``best``.

    The title is prepended if it appears before the first of these containers.
    """
    best = col("best")
    selected = F.filter(
        "containers", lambda c: (c.path == best.path) & (c.kin == best.kin)
    )

    def get_block_texts(container: Column, index: Column) -> Column:
        body = F.slice("blocks", container.first + 1, container.size)
        skip_title_lookup = (index > 0) | exists(
            body, lambda block: block.title_of.isNotNull()
        )
        preceding = F.slice(
            "blocks", 1, when(skip_title_lookup, 0).otherwise(container.first)
        )
        titles = F.filter(
            preceding, lambda block: container.path.startswith(block.title_of)
        )
        blocks = concat(F.slice(titles, -1, 1), body)
        return F.filter(
            blocks, lambda block: block.furniture == container.furniture
        ).text

    return array_join(flatten(transform(selected, get_block_texts)), "\n")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table and extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)
