"""Main-content extraction from web pages, using per-host voting on content paths.

Each page scores its containers and votes for the tag-and-class path of the highest-scoring one. The
paths selected for a host are then used to extract all its pages. This corrects pages on which a
long comment thread or a teaser outscores a short article.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from watchpost.functions.sql import literal, named_columns
from watchpost.llm.html_outline import Outline
from watchpost.llm.steps import store
from watchpost.llm.words import slice_batches
from watchpost.operators.joins import attach

MIN_VOTES = 2
MIN_SHARE = 0.2

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PATH_TYPE = pa.list_(pa.string())
_ARTICLES_SCHEMA = "page_id bigint, url string, text string, path array<string>"


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host_expr = (
        f"coalesce(lower(regexp_extract(string(url), {literal(_HOST_PATTERN)}, 1)), '')"
    )
    html_expr = "make_valid_utf8(coalesce(string(html), ''))"
    return pages_df.select(
        *named_columns(
            page_id="bigint(page_id)", url="string(url)", host=host_expr, html=html_expr
        )
    )


def _find_candidate_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="html"):
        best_containers = (Outline(html).best() for html in batch["html"].to_pylist())
        paths = pa.array(
            [container and container.path for container in best_containers], _PATH_TYPE
        )
        yield pa.record_batch({"host": batch["host"], "path": paths})


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="html"):
        texts, paths = [], []
        for html, host_paths in zip(
            batch["html"].to_pylist(), batch["paths"].to_pylist()
        ):
            outline = Outline(html)
            container = outline.at(host_paths or ()) or outline.best()
            texts.append(outline.text(container))
            paths.append(container and container.path)
        extracted_columns = {
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, _PATH_TYPE),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted_columns
        )


def select_content_paths(
    pages_df: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each ``host`` with its number of ``pages`` and selected ``paths``, most votes first.

    A path is selected if it has at least ``min_votes`` votes and ``min_share`` of the host's votes,
    so a host has at most ``1 / min_share`` paths. Ties are broken by path sort order. Pages without
    a host are counted under the empty string and do not vote.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    votes_df = _with_hosts(pages_df).select("host", "html")
    votes_df = votes_df.mapInArrow(
        _find_candidate_paths, "host string, path array<string>"
    )
    vote_counts_df = store(
        votes_df.groupBy("host", "path").agg(*named_columns(votes="count(*)")), "votes"
    )
    host_totals_df = vote_counts_df.groupBy("host").agg(
        *named_columns(
            pages="sum(votes)",
            valid="sum(if(path IS NULL, 0, votes))",
            nominees="count(*)",
        )
    )
    threshold_expr = f"greatest({literal(min_votes)}, {literal(min_share)} * valid)"
    is_selected_expr = f"host != '' AND path IS NOT NULL AND votes >= {threshold_expr}"
    ranked_paths_expr = f"array_sort(collect_list(if({is_selected_expr}, struct(-votes AS rank, path), NULL))).path"
    return (
        attach(vote_counts_df, host_totals_df, "host", counted="nominees")
        .groupBy("host")
        .agg(*named_columns(pages="max(pages)", paths=ranked_paths_expr))
    )


def extract_main_text(
    pages_df: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its container ``path`` for each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line. A page with no host, or with none of its host's selected
    paths, falls back to its own highest-scoring container. Null or empty HTML, or a page without
    prose, produces empty text and a null path. Every row votes and appears in the output, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty
    output.
    """
    host_paths_df = store(select_content_paths(pages_df, min_votes, min_share), "hosts")
    pages_with_paths_df = attach(
        _with_hosts(pages_df), host_paths_df, "host", counted="pages"
    )
    return pages_with_paths_df.mapInArrow(_extract_articles, _ARTICLES_SCHEMA)
