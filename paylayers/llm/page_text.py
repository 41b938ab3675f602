"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Their outlines are aligned with the host's most
frequent outline by simple tree matching. A node whose text is the same wherever it occurs, on at
least half of the host's different pages, is constant; all other nodes are slots for content. A part
of the page (an article, or else a section or div) is template if nothing in it varies. A part with
varying text is kept whole, with the subheadings and notes that recur in every article. What markup
alone shows to be no article text (menus, adverts, forms, comments) is left out before. Article and
main elements decide only where a host has too few pages, and where the alignment would leave
nothing of them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paylayers.llm.batches import limit_batches
from paylayers.llm.html_blocks import PageOutline
from paylayers.llm.tree_matching import align, page_parts
from paylayers.session import work_dir

# Fewer different pages than this can't tell template from content.
TEMPLATE_PAGES = 3
# The share of a host's different pages that a template node is on.
TEMPLATE_SHARE = 0.5


def _parse(html: str | None) -> tuple[str, list[dict], list[dict], bool]:
    """Outline, blocks in page order, a digest of the text in every outline node, and main_is_most.

    main_is_most tells whether article and main elements hold at least half of the text. Where they
    hold less, they may be teasers beside the main text.
    """
    page = PageOutline(html or "")
    outline = page.outline()
    blocks = [{"node": page.numbers[b.node], "text": b.text, "in_main": b.in_main} for b in page.blocks]
    texts: dict[int, list[str]] = {}
    for block in blocks:
        texts.setdefault(block["node"], []).append(block["text"])
    slots = [{"node": n, "digest": xxh64_intdigest("\n".join(t).encode()) >> 1} for n, t in texts.items()]
    in_main = sum(len(b.text) for b in page.blocks if b.in_main)
    return outline, blocks, slots, 0 < sum(len(b.text) for b in page.blocks) <= 2 * in_main


def parse_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host, outline, blocks, slots and main_is_most of every page."""

    @F.pandas_udf(
        "outline string, blocks array<struct<node:int,text:string,in_main:boolean>>, "
        "slots array<struct<node:int,digest:bigint>>, main_is_most boolean"
    )
    def parsed(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_parse(h) for h in html], columns=["outline", "blocks", "slots", "main_is_most"])

    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    return pages.select("page_id", "url", host.alias("host"), parsed("html").alias("parsed")).select(
        "page_id", "url", "host", "parsed.*"
    )


def template_nodes(parsed: DataFrame) -> DataFrame:
    """For each host with enough pages, and each outline: template, the nodes of parts with constant text."""
    # Copies of a page say nothing about the template, so each different page counts once.
    different = parsed.where("host is not null and size(slots) > 0").select("host", "outline", "slots").distinct()
    outlines = different.groupBy("host", "outline").count()
    usual = (
        outlines.groupBy("host")
        .agg(F.max(F.struct("count", "outline"))["outline"].alias("usual"), F.sum("count").alias("host_pages"))
        .where(F.col("host_pages") >= TEMPLATE_PAGES)
    )

    @F.pandas_udf("array<int>")
    def matched(outline: pd.Series, usual: pd.Series) -> pd.Series:
        return pd.Series([align(a, b) for a, b in zip(outline, usual)])

    @F.pandas_udf("array<int>")
    def parts(usual: pd.Series) -> pd.Series:
        return usual.map(page_parts)

    aligned = outlines.join(usual.withColumn("parts", parts("usual")), "host").select(
        "host", "outline", "host_pages", "parts", matched("outline", "usual").alias("matched")
    )
    place = F.get("matched", F.col("node"))
    places = (
        different.select("host", "outline", F.explode("slots").alias("slot"))
        .groupBy("host", "outline", "slot.node")
        .agg(F.min("slot.digest").alias("low"), F.max("slot.digest").alias("high"), F.count("*").alias("pages"))
        .join(aligned, ["host", "outline"])
        .select("host", "outline", "host_pages", "node", "low", "high", "pages", "parts", place.alias("place"))
        .where("place >= 0")
        .withColumn("part", F.get("parts", F.col("place")))
        .drop("parts")
    )
    least = F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("host_pages"))
    constant = (
        places.groupBy("host", "host_pages", "part", "place")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("pages").alias("pages"))
        .withColumn("same", (F.col("low") == F.col("high")) & (F.col("pages") >= least))
    )
    # A host whose pages are all alike shows no difference between template and content.
    varying = constant.where(~F.col("same")).select("host").distinct()
    content_parts = constant.where("low != high").select("host", "part").distinct()
    template = (
        constant.where("same")
        .join(varying, "host", "left_semi")
        .join(content_parts, ["host", "part"], "left_anti")
        .select("host", "place")
    )
    found = places.join(template, ["host", "place"]).select("host", "outline", "node")
    # A null node, which collect_set leaves out, gives outlines without template nodes their row.
    judged = aligned.join(varying, "host", "left_semi").select("host", "outline", F.lit(None).cast("int").alias("node"))
    return found.union(judged).groupBy("host", "outline").agg(F.collect_set("node").alias("template"))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    White space inside a block becomes one space; blocks are joined by an empty line. Null and
    empty pages, and pages without article text, give an empty text. Pages without a readable host
    are judged by their markup alone. Repeated rows give repeated results.
    """
    spark = pages.sparkSession
    limit_batches(spark)
    stored, templates = work_dir(spark, "parsed-pages"), work_dir(spark, "page-templates")
    parse_pages(pages).write.parquet(stored)
    parsed = spark.read.parquet(stored)
    # Stored, so that Spark knows its size and moves the pages only if the templates are too large to.
    template_nodes(parsed).write.parquet(templates)
    content = F.filter("blocks", lambda b: ~F.array_contains("template", b["node"]))
    # Pages that differ in little but a date or a counter make the article look like template.
    lost = ~F.exists(content, lambda b: b["in_main"])
    by_markup = F.filter("blocks", lambda b: b["in_main"] | ~F.col("main_is_most"))
    with_main = F.filter("blocks", lambda b: b["in_main"] | ~F.array_contains("template", b["node"]))
    content = F.when(F.isnull("template"), by_markup).when(lost, with_main).otherwise(content)
    return (
        parsed.join(spark.read.parquet(templates), ["host", "outline"], "left")
        .select("page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
