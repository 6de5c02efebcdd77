"""Verdicts on made-up addresses with labels of their own."""

from __future__ import annotations

from chartwise.llm import url_filter


def test_a_section_with_few_blocked_pages_in_each_branch_is_blocked(spark):
    rows = [(f"https://host.test/{section}/{branch}/page", section == "spam") for section in ("spam", "news") for branch in "abcdefghijklmno" for _ in range(4)]
    rows += [("https://host.test/spam/a/page", None), ("https://host.test/news/a/page", None), ("https://host.test/other/a/page", None), ("https://host.test", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, blocked boolean")
    judged = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules=(("elsewhere.test", "/", "allow"),)).collect()}
    assert [judged[i] for i in range(len(rows))] == ["block"] * 60 + ["allow"] * 60 + ["block", "allow", "allow", "allow"]
