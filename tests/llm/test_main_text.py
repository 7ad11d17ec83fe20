"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import SparkSession

from streamlearn.llm.main_text import Page, extract_main_text

MENU = "<nav><ul><li><a href=/>Home</a><li>About</ul></nav>"


def texts(spark: SparkSession, pages: list[tuple]) -> dict[int, str]:
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {row.page_id: row.text for row in extract_main_text(table).collect()}


def test_article_without_page_parts(spark: SparkSession) -> None:
    page = (
        f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{MENU}<div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>One\n  <b>two</b>&nbsp;three.<br><p>Four<!-- no --><div class='comments'>Nice!</div></article><footer>&copy;</footer>"
    )
    found = texts(spark, [(1, "http://a.example/1", page), (2, None, None), (3, "", ""), (4, "x", "<p>cut off <b"), (5, "http://[", "plain")])
    assert found == {1: "A & B\nOne two three.\nFour", 2: "", 3: "", 4: "cut off <b", 5: "plain"}


def test_recurring_elements_are_removed(spark: SparkSession) -> None:
    page = "<div class=box><p>Welcome to our site</p></div><div><p>Story number {}</p></div>"
    pages = [(k, f"http://a.example/{k}", page.format(k)) for k in range(8)] + [(9, "http://b.example/", page.format(9))]
    found = texts(spark, pages)
    assert found[3] == "Story number 3"
    assert found[9] == "Welcome to our site\nStory number 9"


def test_paragraphs_of_repeated_articles_stay(spark: SparkSession) -> None:
    pages = [(k, "http://a.example/", "<article><p>Same story</p></article>") for k in range(8)]
    assert set(texts(spark, pages).values()) == {"Same story"}


def test_copies_of_a_page_are_no_template_and_ids_may_be_null(spark: SparkSession) -> None:
    story = "<div><p>Same story</p></div>"
    assert set(texts(spark, [(k, "http://a.example/", story) for k in range(8)]).values()) == {"Same story"}
    page = "<div class=box><p>Welcome</p></div><div><p>Story {}</p></div>"
    found = texts(spark, [(k or None, "http://a.example/", page.format(k)) for k in range(7)])
    assert found[None] == "Story 0"


def test_article_parts_with_names_like_page_parts_stay(spark: SparkSession) -> None:
    page = "<article><div class='entry-header'><h2>Sub</h2></div><p class='notice-period'>Four weeks</p><div class='x ad'>Buy</div></article>"
    assert texts(spark, [(1, "http://a.example/", page)]) == {1: "Sub\nFour weeks"}


@pytest.mark.parametrize(
    "part", ["<a ", "<a '", '<a ">" ', "<", "<!", "<!--", "<b>x", "<div>", "</x>", "<div></x>", "<script>", "<p>a</b>"]
)
def test_time_grows_with_the_length(part: str) -> None:
    """A page of a million characters takes seconds, however broken it is."""
    start = time.process_time()
    Page(part * (1_000_000 // len(part))).text({1})
    assert time.process_time() - start < 30


def test_broken_markup() -> None:
    assert Page("a < b <p>x</p> <a 'c").text(set()) == "a < b\nx\n<a 'c"
    assert Page("<p title='a > b'>x</p><i title=\"it's\">y</i>").text(set()) == "x\ny"
    assert Page("<title>no</title>yes<!-- no --><!doctype no><style>p > a {}").text(set()) == "yes"
