"""Article dumps: one tab-separated line per article, with a title and an XML body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode, replace, size, when

from tidegraph.functions.fields import split_fields
from tidegraph.functions.links import parse_links
from tidegraph.operators.grouping import keep_first, keep_last

# Dump format: the title and body field indexes, the missing-body marker and the newline escape sequence.
TITLE_FIELD = 1
BODY_FIELD = 3
MISSING_BODY = "\\N"
ESCAPED_NEWLINE = "\\n"


def split_article_lines(lines: DataFrame) -> DataFrame:
    """Add `title` and the escaped `body` to each line, and flag lines with too few fields as `rejected`."""
    fields = split_fields("line")
    return lines.withColumns(
        {
            "title": get(fields, TITLE_FIELD),
            "body": get(fields, BODY_FIELD),
            "rejected": size(fields) <= BODY_FIELD,
        }
    )


def scan_articles(lines: DataFrame) -> DataFrame:
    """Replace `line` with `title` and the escaped `body`, dropping rejected lines."""
    return split_article_lines(lines).filter("NOT rejected").drop("line", "rejected")


def get_rejected_article_lines(lines: DataFrame) -> DataFrame:
    """Return the input rows that `scan_articles` drops."""
    return split_article_lines(lines).filter("rejected").select(lines.columns)


def decode_body() -> Column:
    """Return the `body` column with newlines unescaped, or null where it is marked as missing."""
    return when(
        col("body") != MISSING_BODY, replace("body", lit(ESCAPED_NEWLINE), lit("\n"))
    )


def decode_articles(lines: DataFrame) -> DataFrame:
    """Apply `scan_articles` and decode each body."""
    return scan_articles(lines).withColumn("body", decode_body())


def parse_articles(lines: DataFrame) -> DataFrame:
    """Replace `line` with `title` and its link `targets`. Bodies are dropped here, before any shuffle."""
    return (
        scan_articles(lines)
        .withColumn("targets", parse_links(decode_body())["targets"])
        .drop("body")
    )


def find_malformed_articles(lines: DataFrame) -> DataFrame:
    """Return the articles whose decoded `body` is not well-formed XML, with the parse error as `reason`."""
    parsed_articles = decode_articles(lines).withColumn(
        "reason", parse_links(col("body"))["error"]
    )
    return parsed_articles.filter("reason IS NOT NULL")


def deduplicate_dump_articles(lines: DataFrame) -> DataFrame:
    """Deduplicate a dump by title, returning `(title, line_no, targets)` from each title's first line."""
    return keep_first(parse_articles(lines), ["title"], ["line_no"])


def get_latest_edits(updates: DataFrame) -> DataFrame:
    """Return the latest edit for each title as `(title, update_id, edited_at, targets)`."""
    return keep_last(parse_articles(updates), ["title"], ["edited_at", "update_id"])


def build_link_edges(articles: DataFrame) -> DataFrame:
    """Build one `(src, pos, dst)` edge per link, keeping duplicates, self-links and links to missing titles."""
    return articles.select(
        col("title").alias("src"), posexplode("targets").alias("pos", "dst")
    )


def build_link_graph(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the vertex and edge DataFrames from `(title, targets)` articles."""
    return articles.select(col("title").alias("id")), build_link_edges(articles).drop(
        "pos"
    )
