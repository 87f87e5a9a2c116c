"""Crawled news posts (nested JSON documents): latest version per post,
flattening, child tables per list, comments, HTML text, match tables,
encryption round trip and re-crawl statistics.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import decrypt_column, encrypt_column
from strata.functions.html import html_table_rows, html_to_text
from strata.functions.strings import strip_tags, word_count
from strata.operators.relational import latest_per_key, with_scalar
from strata.session import work_path
from strata.sources.files import write_csv
from strata.sources.tables import read_table

LABEL_LISTS = {"categories": "category", "tags": "tag", "companies": "company"}
LINK_LISTS = {"vsitems": "item", "external_scripts": "script"}


def raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_posts")


def latest_posts(df: DataFrame) -> DataFrame:
    """The newest crawl (greatest modified_gmt) of every post."""
    return latest_per_key(df, "id", ["modified_gmt"])


def flatten_posts(posts: DataFrame) -> DataFrame:
    """One flat row per post: author, SEO, sponsor ('' when absent), image, tag-free text, counts."""
    text = strip_tags("content")
    comments = F.coalesce(F.col("comments.comments"), F.array())
    return posts.select(
        "id", "date_gmt", "modified_gmt", "title",
        F.col("author.display_name").alias("author_name"),
        F.col("seo.title").alias("seo_title"), F.col("seo.description").alias("seo_description"),
        F.coalesce(F.col("sponsor.name"), F.lit("")).alias("sponsor_name"),
        F.col("featured_image.source").alias("image_url"),
        text.alias("content_text"), word_count(text).alias("word_count"),
        F.size(F.filter(comments, lambda c: c["content"].isNotNull())).cast("int").alias("n_comments"))


def label_rows(posts: DataFrame) -> DataFrame:
    out = None
    for col, kind in LABEL_LISTS.items():
        part = posts.select(F.col("id").alias("post_id"), F.lit(kind).alias("kind"),
                            F.explode(col).alias("_l")).select(
            "post_id", "kind", F.col("_l.id").alias("label_id"), F.col("_l.name").alias("label_name"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def link_rows(posts: DataFrame) -> DataFrame:
    out = None
    for col, kind in LINK_LISTS.items():
        part = posts.select(F.col("id").alias("post_id"), F.lit(kind).alias("kind"),
                            F.posexplode(col).alias("_p", "value")).select(
            "post_id", "kind", (F.col("_p") + 1).cast("int").alias("position"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def comment_rows(posts: DataFrame) -> DataFrame:
    c = posts.select(F.col("id").alias("post_id"), F.explode("comments.comments").alias("_c"))
    return c.filter(F.col("_c.content").isNotNull()).select(
        F.col("_c.id").alias("comment_id"), "post_id", html_to_text(F.col("_c.content")).alias("text"))


def posts_etl(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The news ETL: latest posts flattened to CSV, plus one child table per list."""
    target = target or work_path(spark, "posts_etl")
    latest = latest_posts(raw_posts(spark, folder)).checkpoint(eager=True)
    flat = flatten_posts(latest)
    flat.write.mode("overwrite").parquet(os.path.join(target, "posts"))
    back = spark.read.parquet(os.path.join(target, "posts"))
    write_csv(back, os.path.join(target, "posts_csv"))
    for rows, lists in ((label_rows(latest), LABEL_LISTS), (link_rows(latest), LINK_LISTS)):
        for name, kind in lists.items():
            rows.filter(F.col("kind") == kind).write.mode("overwrite").parquet(os.path.join(target, name))
    comment_rows(latest).write.mode("overwrite").parquet(os.path.join(target, "comments"))
    return back


_LATEST_SQL = "SELECT * FROM news_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_gmt DESC) = 1"

POSTS_ETL_SQL = f"""
SELECT id, date_gmt, modified_gmt, title, author.display_name AS author_name, seo.title AS seo_title,
  seo.description AS seo_description, coalesce(sponsor.name, '') AS sponsor_name,
  featured_image.source AS image_url,
  CAST(len(coalesce(list_filter(comments.comments, lambda c: c.content IS NOT NULL), [])) AS INTEGER) AS n_comments
FROM ({_LATEST_SQL})
"""


def labels_exploded(spark: SparkSession, folder: str) -> DataFrame:
    return label_rows(latest_posts(raw_posts(spark, folder)))


LABELS_EXPLODED_SQL = f"""
WITH p AS ({_LATEST_SQL})
SELECT DISTINCT post_id, kind, l.id AS label_id, l.name AS label_name FROM (
  SELECT id AS post_id, 'category' AS kind, unnest(categories) AS l FROM p
  UNION ALL SELECT id, 'tag', unnest(tags) FROM p
  UNION ALL SELECT id, 'company', unnest(companies) FROM p)
"""


def links_exploded(spark: SparkSession, folder: str) -> DataFrame:
    return link_rows(latest_posts(raw_posts(spark, folder)))


LINKS_EXPLODED_SQL = f"""
WITH p AS ({_LATEST_SQL})
SELECT id AS post_id, 'item' AS kind, CAST(generate_subscripts(vsitems, 1) AS INTEGER) AS position,
       unnest(vsitems) AS value FROM p
UNION ALL
SELECT id, 'script', CAST(generate_subscripts(external_scripts, 1) AS INTEGER), unnest(external_scripts) FROM p
"""


def comments_flat(spark: SparkSession, folder: str) -> DataFrame:
    return comment_rows(latest_posts(raw_posts(spark, folder)))


def post_html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    return latest_posts(raw_posts(spark, folder)).select("id", html_to_text("content").alias("text"))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Football results from <table> rows with four cells: date, home team, 'a - b', away team."""
    posts = latest_posts(raw_posts(spark, folder)).select("id", html_table_rows("content", 4).alias("_rows"))
    rows = posts.select(F.col("id").alias("post_id"), F.posexplode("_rows").alias("_i", "_r"))
    score = F.regexp_extract(F.element_at("_r", 3), r"^\s*(\d+)\s*-\s*(\d+)\s*$", 0)
    goals = lambda i: F.when(score != "", F.regexp_extract(F.element_at("_r", 3), r"^\s*(\d+)\s*-\s*(\d+)\s*$", i)
                             .cast("int"))
    return rows.select(
        "post_id", (F.col("_i") + 1).cast("int").alias("row_no"),
        F.try_to_timestamp(F.element_at("_r", 1), F.lit("dd-MM-yyyy")).cast("date").alias("match_date"),
        F.trim(F.element_at("_r", 2)).alias("home_team"), goals(1).alias("home_goals"),
        goals(2).alias("away_goals"), F.trim(F.element_at("_r", 4)).alias("away_team"))


def content_encryption(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """AES-GCM ciphertext of each post body and the decrypted text, with a round-trip check.

    With no key given a fresh 256-bit key is drawn for the run; pass the key
    to decrypt later.
    """
    key = key or secrets.token_bytes(32)
    # A column of a one-row table: plans and event logs show its name, not its value.
    secret = spark.createDataFrame([(bytearray(key),)], "_key binary")
    posts = with_scalar(latest_posts(raw_posts(spark, folder)).select("id", "content"), secret)
    enc = posts.withColumn("ciphertext", encrypt_column("content", F.col("_key")))
    dec = enc.withColumn("decrypted", decrypt_column("ciphertext", F.col("_key")))
    return dec.select("id", F.base64("ciphertext").alias("ciphertext_b64"),
                      F.col("decrypted").eqNullSafe(F.col("content")).alias("round_trip_ok"))


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_posts(spark, folder).groupBy("id").agg(
        F.count("*").alias("n_versions"), F.min("modified_gmt").alias("first_modified"),
        F.max("modified_gmt").alias("last_modified"))


VERSION_COUNTS_SQL = """
SELECT id, count(*) AS n_versions, min(modified_gmt) AS first_modified, max(modified_gmt) AS last_modified
FROM news_posts GROUP BY id
"""
