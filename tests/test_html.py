"""HTML extraction rules (pages below are made up for the tests)."""

from keywatch.functions import html

PAGE = (
    '<html><head><script>var s="</p><p>x";</script><style>p{}</style></head><body>'
    '<nav><p>Menu</p></nav><div id="article-body"><p>a &amp; b &lt;c&gt; &quot;d&quot; &#x27;e&#x27;'
    '<p>two <b>bold</b> <!-- hidden --></p><div><p>nested</p></div><ul><li>list</li></ul>tail'
    "<p>last</div><p>Footer</p></body></html>"
)


def test_paragraphs_close_as_in_html5():
    assert html.paragraphs_text(PAGE) == "a & b <c> \"d\" 'e'\ntwo bold \nnested\nlast\n"


def test_missing_container_and_empty_container():
    assert html.paragraphs_text("<p>no container</p>") is None
    assert html.paragraphs_text('<div id="article-body">text only</div>') == ""


def test_custom_container_selector():
    assert html.paragraphs_text('<article><h1>T</h1><p>x</p></article>', "article") == "x\n"


BLOG = (
    '<span class="author vcard"><a href="/a">Ann &amp; Bo</a></span>'
    '<div class="entry-content"><div class="pf-content">lead<p>p1</p><!-- c --><ul><li>i1</li><li>i2</ul>'
    "<blockquote>q</blockquote></div></div>"
    '<footer class="entry-meta"><a rel="category tag">Markets</a><a rel="tag">skip</a>'
    '<a rel="category tag">Policy</a></footer>'
    '<time class="entry-date updated" datetime="2026-06-30T10:00:00+02:00">x</time>'
)


def test_blog_children_and_meta():
    root = html.parse(BLOG)
    assert html.child_nodes_text(root, "div.entry-content", "div.pf-content") == "lead\np1\ni1i2\nq\n"
    assert html.blog_meta(root) == {
        "author": "Ann & Bo",
        "tags": ["Markets", "Policy"],
        "datetime": "2026-06-30T10:00:00+02:00",
    }


def test_blog_meta_requires_author_footer_and_time():
    assert html.blog_meta(html.parse(BLOG.replace('class="entry-meta"', 'class="x"'))) is None
    assert html.blog_meta(html.parse(BLOG.replace("datetime=", "data-x="))) is None


def test_archive_items():
    page = (
        '<div id="content"><article id="post-1"><h2 class="entry-title"><a href="u1">T &amp; 1</a></h2>'
        '<div class="entry-summary"><p>S1</p><p>more</p></div></article>'
        '<article id="post-2"><h2 class="entry-title"><a>T2</a></h2></article></div>'
    )
    assert html.archive_articles(page) == [
        {"article_id": "post-1", "title": "T & 1", "href": "u1", "summary": "S1"},
        {"article_id": "post-2", "title": "T2", "href": None, "summary": None},
    ]
    assert html.archive_articles("") == []


def test_text_around_a_bare_less_than_is_one_node():
    assert html.parse("<p>loss < 5%</p>").children[0].children == ["loss < 5%"]
