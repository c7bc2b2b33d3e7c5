"""Which URLs to crawl or keep, by rules for hosts and by what labelled pages say about similar paths.

Pages of one kind lie under similar paths: ``/de/item/417`` and ``/de/item/93`` differ only in a segment that varies
from page to page. Each host's paths make up a tree. Below every node, segments that recur are branches of their own and
all others share a wildcard branch, so a leaf stands for a path template such as ``/de/item/*``. Sibling branches whose
labels don't differ beyond chance are merged, so that rare ones borrow evidence. A template is rejected if the share of
unwanted pages in its branch, smoothed towards that of the node above, is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import corpus_table, stored
from meteoframe.operators.broadcasts import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
#: Host and path rules of the default list: (rule, verdict).
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
#: A segment is a branch of its own if it makes up this share of the pages below its node, and this many pages.
MIN_SHARE, MIN_PAGES = 0.02, 5
#: Branches are merged unless their shares of unwanted pages differ by this many standard errors.
DIFFERENT = 2.0
#: Labelled pages that the share above a node counts for, and the smoothed share from which a template is rejected.
SMOOTHING, REJECT_SHARE = 5.0, 0.9
#: Branch of the segments that don't recur, and of the pages whose path ends at a node.
WILDCARD, END = "*", ""
#: Nodes of one level that are sent to all tasks; each has at most 1 / MIN_SHARE + 2 branches.
MAX_BROADCAST_NODES = 20_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(found(1), upper, upper.lower()), found(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits: for its host and all subdomains, if the path starts with the rule's path."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def smoothed(n: Column, bad: Column, above: Column) -> Column:
    """Share of ``bad`` among ``n`` labelled pages, smoothed towards the share ``above``."""
    return (bad + SMOOTHING * above) / (n + SMOOTHING)


def merge_similar(branches: Column) -> Column:
    """Groups of similar branches, as an array of structs ``n``, ``bad`` and ``members``.

    ``branches`` are structs that begin with their share of unwanted pages and have ``n`` labelled pages, ``bad`` of them
    unwanted. In the order of their shares, each joins the group so far unless it differs from all of that together.
    """
    alone = lambda b: F.struct(b["n"].alias("n"), b["bad"].alias("bad"), F.array(b).alias("members"))

    def add(groups: Column, b: Column) -> Column:
        last = F.element_at(groups, -1)
        n, bad = last["n"] + b["n"], last["bad"] + b["bad"]
        pooled = (bad + 1) / (n + 2)
        error = F.sqrt(pooled * (1 - pooled) * (1 / b["n"] + 1 / last["n"]))
        joined = F.struct(n.alias("n"), bad.alias("bad"), F.array_append(last["members"], b).alias("members"))
        differs = b["bad"] / b["n"] - last["bad"] / last["n"] > DIFFERENT * error
        return F.when(differs, F.array_append(groups, alone(b))).otherwise(F.array_append(F.slice(groups, 1, F.size(groups) - 1), joined))

    in_order = F.array_sort(branches)
    return F.when(F.size(branches) > 0, F.aggregate(F.slice(in_order, 2, F.size(branches)), F.array(alone(F.get(in_order, F.lit(0)))), add))


def _branches(pages: DataFrame, level: int) -> DataFrame:
    """One row for each node of a level: ``host``, ``template`` and a map ``branches`` with what is below each of them."""
    segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(END))
    by_segment = pages.groupBy("host", "template", segment.alias("branch")).agg(
        F.count("*").alias("pages"), F.count("unwanted").alias("n"), F.count_if("unwanted").alias("bad"), F.max(F.size("segments")).alias("depth"),
        F.min("path_key").alias("low"), F.max("path_key").alias("high"), F.max("node_pages").alias("node_pages"), F.max("purity").alias("above"),
    )
    own = (F.col("branch") == END) | (F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SHARE * F.col("node_pages"))
    by_branch = by_segment.withColumn("branch", F.when(own, F.col("branch")).otherwise(WILDCARD)).groupBy("host", "template", "branch").agg(
        *[F.sum(name).alias(name) for name in ("pages", "n", "bad")], F.max("depth").alias("depth"),
        (F.min("low") == F.max("high")).alias("alike"), F.max("above").alias("above"),
    )
    branch = F.struct((F.col("bad") / F.nullif("n", F.lit(0))).alias("share"), "branch", "pages", "n", "bad", "depth", "alike")
    nodes = by_branch.groupBy("host", "template").agg(F.collect_list(branch).alias("all"), F.max("above").alias("above"))
    groups = nodes.withColumn("groups", merge_similar(F.filter("all", lambda b: b["n"] > 0)))
    below = lambda b, purity: F.struct(b["branch"], F.struct(b["pages"].alias("pages"), b["depth"].alias("depth"), b["alike"].alias("alike"), purity.alias("purity")))
    # A single group holds all labels of the node, which say nothing new. Branches without labels are judged by the node.
    purity = lambda g: F.when(F.size("groups") == 1, F.col("above")).otherwise(smoothed(g["n"], g["bad"], F.col("above")))
    labelled = F.flatten(F.transform("groups", lambda g: F.transform(g["members"], lambda b: below(b, purity(g)))))
    others = F.transform(F.filter("all", lambda b: b["n"] == 0), lambda b: below(b, F.col("above")))
    entries = F.when(F.col("groups").isNull(), others).otherwise(F.concat(labelled, others))
    return groups.select("host", "template", F.map_from_entries(entries).alias("branches"))


def with_templates(pages: DataFrame) -> DataFrame:
    """``pages``, which have ``host``, ``path`` and the boolean ``unwanted``, with ``template`` and ``purity``.

    ``purity`` is the smoothed share of unwanted pages, 0 if no page has a label. The tree grows by one level for each pass
    over the pages whose node can still be split: those with ``MIN_PAGES`` or more pages and more than one path.
    A ``*`` in a path is written as ``%2A``.
    """
    overall = pages.agg(F.avg(F.col("unwanted").cast("int"))).first()[0] or 0.0
    segments = F.array_remove(F.split(F.replace("path", F.lit(WILDCARD), F.lit("%2A")), "/"), "")
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("node_pages"), smoothed(F.count("unwanted"), F.count_if("unwanted"), F.lit(overall)).alias("purity")
    )
    split = pages.join(broadcast_if_small(hosts), "host").withColumns({"segments": segments, "template": F.lit("")})
    growing, level, grown = split.withColumn("path_key", F.xxhash64("segments")), 0, []
    while True:
        nodes = broadcast_if_small(_branches(growing, level), MAX_BROADCAST_NODES)
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(END))
        branch = F.when(F.map_contains_key("branches", F.col("segment")), F.col("segment")).otherwise(WILDCARD)
        placed = growing.withColumn("segment", segment).join(nodes, ["host", "template"]).withColumn("branch", branch)
        placed = placed.withColumn("below", F.col("branches")[F.col("branch")])
        rest = F.slice("segments", level + 2, F.greatest(F.size("segments"), F.lit(1)))
        recurs = F.col("below.alike") & (F.col("below.pages") >= MIN_PAGES)
        rest = F.when(recurs, rest).otherwise(F.transform(rest, lambda _: F.lit(WILDCARD)))
        grows = (F.col("branch") != END) & (F.col("below.pages") >= MIN_PAGES) & (F.col("below.depth") > level + 1) & ~F.col("below.alike")
        steps = F.when(F.col("branch") == END, F.array().cast("array<string>")).when(grows, F.array("branch")).otherwise(F.concat(F.array("branch"), rest))
        template = F.concat("template", F.array_join(F.transform(steps, lambda s: F.concat(F.lit("/"), s)), ""))
        placed = placed.select(
            *pages.columns, "segments", "path_key", template.alias("template"), F.col("below.pages").alias("node_pages"),
            F.col("below.purity").alias("purity"), grows.alias("grows"),
        )
        placed = stored(placed, "path-tree")
        grown.append(placed.where("not grows").select(*pages.columns, "template", "purity"))
        growing, level = placed.where("grows").drop("grows"), level + 1
        if growing.isEmpty():
            return reduce(DataFrame.union, grown)


def with_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``unwanted``: whether the document whose text the page holds is labelled bad or toxic.

    A page's text is that of its article below the heading, and only letters and digits are compared. ``unwanted`` is null
    for pages without a labelled document; where copies of one are labelled differently, at least half must be unwanted.
    """
    other = r"[^\p{L}\p{N}]"  # one at a time, so that none takes the start of a tag along
    key = lambda text: F.when(text != "", F.xxhash64(F.lower(text)))
    article = F.regexp_extract("html", r"(?s)<article\b[^>]*>(.*?)</article>", 1)
    held = F.regexp_replace(article, r"(?s)<h1\b[^>]*>.*?</h1>|<[^>]*>|&#?\w+;|" + other, "")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    texts = docs.select("doc_id", key(F.regexp_replace("text", other, "")).alias("key")).where("key is not null")
    known = texts.join(labels.select("doc_id", unwanted.alias("unwanted")), "doc_id").groupBy("key")
    by_text = known.agg((F.avg(F.col("unwanted").cast("int")) >= 0.5).alias("unwanted"))
    return pages.select("page_id", "url", key(held).alias("key")).join(by_text, "key", "left").drop("key")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every page.

    A rule decides the pages that it fits. All others are blocked if their template is rejected, by the pages whose
    boolean ``unwanted`` isn't null; without that column there are none. A template without labelled pages is judged by the
    node above it. URLs that are null or have no host are allowed. Rules are no labels, as they say nothing about paths
    beside theirs. Repeated pages count as often as they occur.
    """
    host, path = url_parts(F.col("url"))
    unwanted = F.col("unwanted") if "unwanted" in pages.columns else F.lit(None).cast("boolean").alias("unwanted")
    known = with_templates(pages.select("page_id", host.alias("host"), path.alias("path"), unwanted))
    ruled = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for rule in rules for x in rule])[F.col("rule")] if rules else F.lit(None).cast("string")
    method = F.when((F.col("purity") >= REJECT_SHARE) & (F.col("host") != ""), BLOCK).otherwise(ALLOW)
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(by_rule, method).alias("verdict"), "template", "purity")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, with the labels of the documents that pages hold."""
    pages, docs, labels = (corpus_table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    return judge_urls(stored(with_labels(pages, docs, labels), "labelled-pages"))
