"""Judge page addresses by rules and by the templates that their hosts' paths follow.

Rules name a host with its subdomains and the beginning of a path. Where none
fits, the page's *template* decides: the paths of a host form a tree whose
variable segments (numbers, hashes, any segment that nearly every page has for
itself) become wildcards. Branches whose share of blocked pages doesn't differ
significantly from their siblings' are merged with them, from the leaves up, as long
as the merged branch is again like its siblings. A template is blocked if
its purity, the blocked share of its branch's labelled pages smoothed towards the share
of all labelled pages, reaches a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.storage import stored
from chartwise.llm.tables import read_table

#: (host, beginning of the path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Levels of the tree; what lies deeper counts as one last segment.
DEPTH = 4
#: A segment is variable if its node has more children than this and under TWICE pages for each.
CHILDREN, TWICE = 20, 2.0
#: Two branches differ if their blocked shares do by so many standard errors.
DIFFERENT = 2.0
#: Weight of the overall blocked share, in pages, and the purity that blocks.
PRIOR, PURITY = 10.0, 0.9


def host_and_path() -> tuple[Column, Column]:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lowered; then up to ``?``, ``#`` or the end."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract("url", pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(rules: tuple[tuple[str, str, str], ...], host: Column, path: Column) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else NULL."""
    fits = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits, F.lit(None))


def path_segments(path: Column, depth: int) -> Column:
    """The first ``depth`` segments of the path, with digits and long hexadecimal runs made wildcards."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    known = F.transform(parts, lambda s: F.regexp_replace(F.regexp_replace(s, "[0-9a-fA-F]{16,}", "*"), "[0-9]+", "*"))
    deeper = F.when(F.size(known) > depth, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.slice(known, 1, depth), deeper)


def path_templates(shapes: DataFrame, depth: int) -> DataFrame:
    """Add ``template`` to rows of distinct (host, segments, pages): variable segments become ``*``, level by level."""
    tree = shapes.withColumn("template", F.lit(""))
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        children = tree.where(F.size("segments") > level).groupBy("host", "template", segment.alias("child")).agg(F.sum("pages").alias("pages"))
        variable = children.groupBy("host", "template").agg(
            ((F.count("*") > CHILDREN) & (F.sum("pages") < F.count("*") * TWICE)).alias("variable")
        )
        tree = tree.join(variable, ["host", "template"], "left").withColumn(
            "template", F.when(F.size("segments") > level, F.concat("template", F.lit("/"), F.when(F.col("variable"), "*").otherwise(segment))).otherwise(F.col("template"))
        ).drop("variable")
    return tree


def merged_branches(templates: DataFrame) -> DataFrame:
    """(host, template, labelled, blocked): the labelled pages of the largest branch that each template merges into.

    ``templates`` has the labelled pages of each (host, template) itself. One without any merges with nothing.
    """
    # a template's own pages, then all that lie below each of its parents, up to the whole host
    parents = "transform(sequence(greatest(size(parts) - 1, 0), 0, -1), k -> if(k = 0, '/', concat('/', array_join(slice(parts, 1, k), '/'), '/')))"
    line = templates.withColumn("parts", F.filter(F.split("template", "/"), lambda s: s != "")).withColumn("line", F.expr(f"concat(array(template), {parents})"))
    line = line.select("host", "template", "labelled", "blocked", "line", F.posexplode("line").alias("level", "node"))
    line = line.withColumn("parent", F.get("line", F.col("level") + 1)).drop("line")
    nodes = line.groupBy("host", "node", "parent").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    around = nodes.select("host", F.col("node").alias("parent"), F.try_divide("blocked", "labelled").alias("pooled"))
    error = F.sqrt(F.try_divide(F.col("pooled") * (1 - F.col("pooled")), "labelled"))
    alike = F.abs(F.try_divide("blocked", "labelled") - F.col("pooled")) <= DIFFERENT * error
    nodes = nodes.join(around, ["host", "parent"], "left").select("host", "node", "labelled", "blocked", F.coalesce(alike, F.lit(False)).alias("alike"))
    last = line.select("host", "template", "level", "node").join(nodes, ["host", "node"]).where("NOT alike")
    last = last.groupBy("host", "template").agg(F.min_by(F.struct("labelled", "blocked"), "level").alias("branch"))
    return last.select("host", "template", "branch.labelled", "branch.blocked")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, depth: int = DEPTH) -> DataFrame:
    """``pages`` (page_id, url, ...) with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    Pages that a rule decides are the labelled ones that the templates learn
    from. If ``pages`` has a boolean column ``blocked``, its values label the
    pages that no rule decides. A url that is NULL or has no ``://`` has an empty
    host and path; a template without labelled pages is allowed unless nearly all
    labelled pages are blocked. Templates tell paths apart down to ``depth`` segments.
    Every row is judged, repeated ones too. Input columns named like the new ones are
    replaced, and ``_rule``, ``_segments`` and ``_label`` are dropped.
    """
    host, path = host_and_path()
    named = pages.withColumns({"host": host, "path": path})
    known = F.col("blocked").cast("boolean") if "blocked" in pages.columns else F.lit(None).cast("boolean")
    ruled = named.withColumn("_rule", longest_rule(rules, F.col("host"), F.col("path"))).withColumns(
        {"_segments": path_segments(F.col("path"), depth), "_label": F.coalesce(F.col("_rule.verdict") == "block", known)}
    )
    shapes = ruled.groupBy("host", F.col("_segments").alias("segments")).agg(
        F.count("*").alias("pages"), F.count("_label").alias("labelled"), F.count_if("_label").alias("blocked")
    )
    placed = stored(path_templates(stored(shapes, "url-shapes"), depth), "url-templates")
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    templates = placed.groupBy("host", "template").agg(*sums)
    total = templates.agg(*sums).select(F.try_divide("blocked", "labelled").alias("share"))
    prior = F.coalesce(F.col("share"), F.lit(0.0)) * PRIOR
    purity = (F.col("blocked") + prior) / (F.col("labelled") + PRIOR)
    verdicts = merged_branches(templates).join(F.broadcast(total)).select("host", "template", purity.alias("purity"))
    judged = placed.join(verdicts, ["host", "template"]).select("host", F.col("segments").alias("_segments"), "template", "purity")
    return (
        ruled.drop("template", "purity")
        .join(judged, ["host", "_segments"])
        .withColumns(
            {
                "rule": F.col("_rule.rule"),
                "verdict": F.coalesce("_rule.verdict", F.when(F.col("purity") >= PURITY, "block").otherwise("allow")),
            }
        )
        .drop("_rule", "_segments", "_label")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's address, with the rule or the template behind it."""
    columns = ["page_id", "host", "path", "rule", "verdict", "template", "purity"]
    return judge_urls(read_table(spark, root, "pages")).select(columns)
