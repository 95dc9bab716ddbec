"""Turning request locators (file paths and URLs) into text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonefield.functions.html import visible_text
from tonefield.functions.decode import utf8_dropping
from tonefield.sources.pages import latest_fetches

URL_SCHEME = r"^(?i)(https?)://"


def normalise_url(col: str) -> F.Column:
    """Lower-case the ``http``/``https`` scheme only; the rest of the URL is compared exactly."""
    c = F.col(col)
    scheme = F.regexp_extract(c, URL_SCHEME, 1)
    return F.concat(F.lower(scheme), c.substr(F.length(scheme) + 1, F.lit(1 << 30)))


def latest_readable_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """``request_id, fetch_id, state, text`` of URL requests: the latest fetch that returned a page.

    ``state`` is ``page``, ``unavailable`` if no fetch of the URL succeeded, or ``missing`` if there was none.
    """
    urls = requests.where((F.col("request_kind") == "files") & F.col("argument").rlike(URL_SCHEME)).select(
        "request_id", normalise_url("argument").alias("url")
    )
    asked = pages.join(urls, "url", "left_semi")
    readable = asked.where((F.col("status_code") == 200) & F.col("html").isNotNull())
    found = latest_fetches(readable).select("url", "fetch_id", "html")
    tried = asked.select("url", F.lit(True).alias("tried")).distinct()
    state = F.when(F.col("fetch_id").isNotNull(), "page").when(F.col("tried"), "unavailable").otherwise("missing")
    return urls.join(tried, "url", "left").join(found, "url", "left").select(
        "request_id", "fetch_id", state.alias("state"), visible_text("html").alias("text")
    )


def resolve_sources(requests: DataFrame, pages: DataFrame, files: DataFrame) -> DataFrame:
    """``request_id, source_kind, source_id, text`` for every request of kind ``files``.

    URLs (``http://`` or ``https://`` in any case) take the latest fetch of the URL: ``page`` with
    its visible text when it returned 200 with a body, else ``unavailable``. Other locators are
    paths of ``files`` (the latest copy if a path repeats), decoded with invalid bytes dropped.
    Anything unmatched is ``missing``. Pages and files that no request names are dropped before
    their bodies are shuffled.
    """
    reqs = requests.where(F.col("request_kind") == "files").select(
        "request_id",
        "argument",
        F.col("argument").rlike(URL_SCHEME).alias("is_url"),
    )
    urls = reqs.where("is_url").select("request_id", normalise_url("argument").alias("url"))
    paths = reqs.where(~F.col("is_url")).select("request_id", F.col("argument").alias("path"))

    fetched = latest_fetches(pages.join(urls, "url", "left_semi")).select(
        "url",
        F.col("fetch_id").alias("source_id"),
        F.when((F.col("status_code") == 200) & F.col("html").isNotNull(), "page")
        .otherwise("unavailable")
        .alias("source_kind"),
        "html",
    )
    from_pages = urls.join(fetched, "url", "left").select(
        "request_id",
        F.coalesce("source_kind", F.lit("missing")).alias("source_kind"),
        "source_id",
        F.when(F.col("source_kind") == "page", visible_text("html")).alias("text"),
    )

    latest_file = files.join(paths, "path", "left_semi").groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id", "content")).alias("f")
    )
    from_files = paths.join(latest_file, "path", "left").select(
        "request_id",
        F.when(F.col("f").isNotNull(), "file").otherwise("missing").alias("source_kind"),
        F.col("f.file_id").alias("source_id"),
        F.coalesce(utf8_dropping(F.col("f.content")), F.when(F.col("f").isNotNull(), F.lit(""))).alias("text"),
    )
    return from_pages.unionByName(from_files)
