"""Queries over the article dump and its edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tidegraph.algorithms.pagerank import pagerank
from tidegraph.algorithms.profiles import link_profile, missing_targets
from tidegraph.algorithms.traversal import hops_to
from tidegraph.jobs.common import JobSettings
from tidegraph.jobs.loads import load_articles
from tidegraph.jobs.rank_articles import rank_article_dump
from tidegraph.jobs.stores import LinkStore
from tidegraph.operators.graph import Graph
from tidegraph.operators.grouping import keep_first
from tidegraph.plans.lineage import new_checkpoint_path, stage
from tidegraph.queries.ranking import RELATIVE_RANK_THRESHOLD
from tidegraph.sources import articles
from tidegraph.sources.tables import read_table
from tidegraph.sources.text import copy_to_text
from tidegraph.sources.versioned import publish


def article_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ranking job on a text copy of the dump and return articles with a rank of at least 1.7/N."""
    work_dir = new_checkpoint_path(spark, "article-ranks")
    dump = copy_to_text(_read_article_lines(spark, data_dir), work_dir, numbered=True)
    settings = JobSettings(
        dump.path, f"{work_dir}/ranks", line_sep=dump.line_sep, numbered=True
    )
    return rank_article_dump(
        spark, settings, threshold=RELATIVE_RANK_THRESHOLD / max(dump.lines, 1)
    ).ranks


def article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and raw body of each dump line that has both."""
    return articles.scan_articles(_read_article_lines(spark, data_dir))


ARTICLE_SCAN_SQL = """
SELECT line_no, fields[2] AS title, fields[4] AS body
FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM article_lines)
WHERE len(fields) >= 4"""


def article_body_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid dump line, unescaping newlines in the body and converting missing bodies to null."""
    return articles.decode_articles(_read_article_lines(spark, data_dir))


ARTICLE_BODY_DECODE_SQL = rf"""
SELECT line_no, title, replace(nullif(body, '\N'), '\n', chr(10)) AS body FROM ({ARTICLE_SCAN_SQL})"""


def vertex_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by title, keeping the first line. Later versions are dropped, not merged."""
    return keep_first(
        articles.scan_articles(_read_article_lines(spark, data_dir)),
        ["title"],
        ["line_no"],
    )


VERTEX_DEDUP_SQL = f"""
SELECT title, line_no, body FROM ({ARTICLE_SCAN_SQL}) QUALIFY line_no = min(line_no) OVER (PARTITION BY title)"""


def article_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a table with one decoded article per title."""
    return load_articles(
        _read_article_lines(spark, data_dir), new_checkpoint_path(spark, "articles")
    )


ARTICLE_TABLE_LOAD_SQL = f"""
SELECT title, line_no, body, count(*) OVER (PARTITION BY title) AS copies FROM ({ARTICLE_BODY_DECODE_SQL})
QUALIFY line_no = min(line_no) OVER (PARTITION BY title)"""


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the dump's articles and publish them as an edge table."""
    return publish(
        articles.build_link_edges(
            articles.deduplicate_dump_articles(_read_article_lines(spark, data_dir))
        ),
        new_checkpoint_path(spark, "links"),
    )


def malformed_article_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines whose links cannot be extracted because the body is malformed XML."""
    return articles.find_malformed_articles(_read_article_lines(spark, data_dir))


def article_link_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edits into the dump's link table, replacing each edited article's existing links."""
    store = LinkStore(spark, new_checkpoint_path(spark, "links"))
    store.load(_read_article_lines(spark, data_dir))
    store.merge(read_table(spark, data_dir, "article_updates"))
    return store.links()


def wanted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that are linked to but do not exist."""
    return missing_targets(
        *articles.build_link_graph(_materialize_parsed_articles(spark, data_dir))
    )


def article_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each article's inbound and outbound links to identify orphans, dead ends and broken links."""
    return link_profile(
        *articles.build_link_graph(_materialize_parsed_articles(spark, data_dir))
    ).withColumnRenamed("id", "title")


def article_click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from each article to the article with the most referrers."""
    titles, links = articles.build_link_graph(
        _materialize_parsed_articles(spark, data_dir)
    )
    most_linked = (
        link_profile(titles, links)
        .orderBy(desc("referrers"), "id")
        .select("id")
        .first()
    )
    target = lit(most_linked and most_linked.id).cast("string")
    distances = hops_to(Graph(titles, links), titles.filter(col("id") == target))
    return distances.select(
        col("id").alias("title"), target.alias("goal"), col("hops").alias("clicks")
    )


def article_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's PageRank before and after the edits. Both runs use the dump's N to stay comparable."""
    line_count = _read_article_lines(spark, data_dir).count()
    original = _materialize_parsed_articles(spark, data_dir)
    edits = stage(
        articles.get_latest_edits(
            read_table(spark, data_dir, "article_updates")
        ).select("title", "targets")
    )
    updated = original.join(edits, "title", "left_anti").union(edits)
    old_ranks = pagerank(
        *articles.build_link_graph(original), population=line_count
    ).toDF("title", "old_rank")
    new_ranks = pagerank(
        *articles.build_link_graph(updated), population=line_count
    ).toDF("title", "new_rank")
    return old_ranks.join(new_ranks, "title", "right")


def _read_article_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_lines")


def _materialize_parsed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the deduplicated articles so that repeated reads do not parse the XML again."""
    return stage(
        articles.deduplicate_dump_articles(_read_article_lines(spark, data_dir)).select(
            "title", "targets"
        )
    )
