from humeur.llm import html_text


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in html_text.extract(pages).collect()}


def test_copies_of_a_page_keep_their_article(spark):
    """One article under many session addresses, which also stand in its links."""
    rows = [(i, f"http://a.b/c?session={i}", f"<div class='story'>The <a href='/?session={i}'>article</a></div>")
            for i in range(30)]
    assert set(texts(spark, rows).values()) == {"The article"}


def test_a_host_of_three_pages_loses_its_menu(spark):
    rows = [(i, f"http://a.b/{i}", f"<div class='top'>Home Contact</div><div class='story'>Story {i}</div>")
            for i in range(3)]
    assert texts(spark, rows) == {i: f"Story {i}" for i in range(3)}


def test_two_versions_of_an_article_keep_it(spark):
    story = "<div class='story'><h2>Title</h2><p>" + "A long story. " * 20 + "</p></div>"
    rows = [(i, f"http://a.b/{i}", f"{story}<div class='seen'>Read {i} times</div>") for i in range(2)]
    assert all(t.startswith("Title\n\nA long story.") for t in texts(spark, rows).values())
