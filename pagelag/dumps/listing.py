"""Parse fetched dump directory pages, whose entries look like::

    <a href="...">demowiki-latest-page.sql.gz</a>   01-Apr-2024 09:38   4096

``polls`` has one row per fetch, possibly duplicated: ``fetch_id``, ``wiki_name``, ``fetched_at`` and ``html``.
File names come from the anchor text, not the ``href``. If a page lists a file more than once, the first entry is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelag.functions.dates import parse_listing_date
from pagelag.functions.file_names import match_tracked_table

# Captures the anchor text and the text between the anchor and the next tag.
_ENTRY_PATTERN = r"(?is)<a(?:\s[^>]*+)?>(.*?)</a>([^<]*+)"


def read_index_pages(spark: SparkSession, path: str, wiki: str) -> DataFrame:
    """Read saved directory pages as polls, using each file's modification time as its fetch time."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "modificationTime").alias("fetch_id"),
            F.lit(wiki).alias("wiki_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
            F.col("content").cast("string").alias("html"),
        )
    )


def parse_dump_listing(polls: DataFrame) -> DataFrame:
    """Return one row per fetch and listed file, with ``listed_date`` and, for tracked files, ``table_name``."""
    file_names, trailing_texts = (
        _extract_entry_group(group).alias(name)
        for group, name in [(1, "file_name"), (2, "tail")]
    )
    fetch_cols = ["fetch_id", "wiki_name", "fetched_at"]
    entries = polls.select(
        *fetch_cols,
        F.posexplode(F.arrays_zip(file_names, trailing_texts)).alias(
            "position", "entry"
        )
    )
    first_entries = entries.groupBy(*fetch_cols, "entry.file_name").agg(
        F.min_by(parse_listing_date(F.col("entry.tail")), "position").alias(
            "listed_date"
        )
    )
    return first_entries.withColumn(
        "table_name", match_tracked_table(F.col("wiki_name"), F.col("file_name"))
    )


def get_tracked_dumps(polls: DataFrame) -> DataFrame:
    """Return the :func:`parse_dump_listing` entries that are base table dumps with a listed date."""
    return parse_dump_listing(polls).filter(
        F.col("table_name").isNotNull() & F.col("listed_date").isNotNull()
    )


def filter_polls_by_wiki(polls: DataFrame, wiki: str) -> DataFrame:
    return polls.filter(F.col("wiki_name") == wiki)


def get_latest_poll(polls: DataFrame, wiki: str) -> DataFrame:
    """Return the latest fetch of a wiki's directory page, whether or not it succeeded."""
    return (
        filter_polls_by_wiki(polls, wiki)
        .orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
        .limit(1)
    )


def _extract_entry_group(group: int) -> Column:
    return F.regexp_extract_all("html", F.lit(_ENTRY_PATTERN), group)
