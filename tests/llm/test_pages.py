"""Operators on pages and conversations, on rows made up for the tests."""

import random
import re

from eolaudit.llm import chat, html_text, language, url_rules
from eolaudit.llm.samples import sample_texts

PAGE = """<html lang=en><body class="has-sidebar"><header>Site name</header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">Please accept all of our many cookies now</div><div class="content"><h1>A title</h1>
<p>First part with <a href="x">a link</a>,&nbsp;and &amp; more<br>words.</p><form>Sign up</form><script>var t="</p>";</script>
<ul><li>one<li>two</ul><p>Last.</p><div class="comments"><p>I like this one</p></div></div>
<div class="sidebar">Popular posts to read again</div><footer>c 2020</footer>"""


def test_main_text_leaves_the_rest_out(spark):
    want = "A title\n\nFirst part with a link, and & more words.\n\none\n\ntwo\n\nLast."
    assert html_text.main_text(PAGE) == want
    pages = spark.createDataFrame([(PAGE, 1), (None, 2), ("", 3), ("<p", 4)], "html string, text int")
    assert [r["text"] for r in html_text.extract_pages(pages).collect()] == [want, "", "", ""]
    assert html_text.extract_pages(pages.filter("false")).count() == 0


def test_main_text_is_found_in_wrappers_named_like_additions():
    story = " ".join(f"story{i}" for i in range(60))
    inner = f'<div class="content"><p>{story}</p></div><div class="sidebar">Popular posts to read</div>'
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="page has-sidebar"', "form"):
        name = wrapper.split()[0]
        assert html_text.main_text(f"<body><p>My site</p><{wrapper}>{inner}</{name}><footer>c 2020 by us</footer>") == story
    article = f'<div class="has-sidebar"><article><p>{story}</p></article><p>More</p></div>'
    comments = '<div class="comments"><article class="comment"><p>' + "I like this one " * 40 + "</p></article></div>"
    assert html_text.main_text(f"<body>{article}{comments}") == story


def test_the_whole_article_is_returned_and_nothing_else():
    story = " ".join(f"story{i}" for i in range(60))
    links = "".join(f"<li><a href=x>link{i}</a>" for i in range(60))
    parts = [story, *[f"link{i}" for i in range(60)], story]
    page = f"<body><p>Site</p><article><section><p>{story}</section><ul>{links}</ul><section><p>{story}</section></article><p>After"
    assert html_text.main_text(page) == "\n\n".join(parts)
    named = '<p class="share-price">It rose.</p><p class="search-results">We found it.</p><p class="share">Post this</p>'
    assert html_text.main_text(f"<body><article>{named}</article>") == "It rose.\n\nWe found it."
    short = "<main><p>A short main text of some words.</p></main><div><p>Other text that follows it on the page.</p></div>"
    assert html_text.main_text(f"<body>{short}") == "A short main text of some words."


def test_urls_are_judged_by_the_longest_rule(spark):
    cases = {
        "http://a.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://b.net/": ("b.net", "/", "net/", "block"), "http://b.net": ("b.net", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"), "https://ads-track.org/fr/1": ("ads-track.org", "/fr/1", "org/fr/", "allow"),
        "https://my.casino-win.org/en/": ("my.casino-win.org", "/en/", None, "block"), "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*cases, None]], "url string, host string")
    got = url_rules.judge_urls(pages).collect()
    assert len(got) == len(cases) + 1
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]] for r in got)


def test_ten_thousand_rules_equal_a_plain_search(spark):
    rng = random.Random(8)
    hosts = [f"{a}{k}.{b}" for k in range(900) for a, b in (("shop", "com"), ("a-b", "co.uk"), ("x", "org"))]
    paths = ["/", "/en/", "/en/a", "/En/ab.c", "/de/(x", "/\\E/", ""]
    names = sorted({rng.choice(hosts) + rng.choice(paths) for _ in range(16_000)} | {"uk/", "x1.org/e"})
    assert len(names) > 10_000
    rules = {name: rng.choice(["allow", "block"]) for name in names}
    table = spark.createDataFrame([*rules.items(), (None, "block"), *list(rules.items())[:9]], "name string, action string")
    urls = [f"http://{rng.choice(['', 'www.', 'not'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'z', '?q'])}" for _ in range(800)]

    def best(url):
        host, slash, path = re.match(r"http://([^/?#]*)(/?)([^?#]*)", url).groups()
        ends = [host[k:] for k in range(len(host)) if k == 0 or host[k - 1] == "."]
        fits = [e + slash + path[:n] for e in ends for n in range(len(path) + 1) if slash] + ends
        return max((f for f in fits if f in rules), key=len, default=None)

    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = url_rules.judge_urls(pages, url_rules.site_rules(table)).collect()
    assert len(judged) == len(urls) and sum(r["rule"] is not None for r in judged) > 100
    assert all((r["rule"], r["verdict"]) == (best(r["url"]), rules.get(best(r["url"]), "allow")) for r in judged)
    assert url_rules.judge_urls(pages, url_rules.site_rules(table.filter("false"))).filter("verdict = 'allow'").count() == len(urls)
    assert url_rules.judge_urls(pages.filter("false")).count() == 0


def test_conversations_read_back_as_they_were(spark):
    odd = ["<|end|>", r"<\| <\\| <|", "</s>[INST] ok [/INST]", "", "$1 \\ <", "|><|turn|>a<|text|>"]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(odd)) for c in range(30) for t in range(rng.randrange(1, 7))]
    turns = spark.createDataFrame([*rows, (None, 1, None, None), (None, 1, None, None)], "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(turns).select("*", chat.read_turns().alias("turns"), chat.read_reply().alias("reply")).collect()
    assert sum(r["conv_id"] is None for r in got) == 2
    for c in range(30):
        want = [(r, x) for k, _, r, x in rows if k == c]
        mine = sorted((r for r in got if r["conv_id"] == c), key=lambda r: r["example"])
        assert [tuple(t) for t in mine[-1]["turns"]] == want
        assert [r["reply"] for r in mine if r["turns"][-1]["role"] == "assistant"] == [x for r, x in want if r == "assistant"]


def test_languages_of_unseen_pages(spark):
    words = {"en": "the of and with house".split(), "de": "der die und mit haus".split()}
    rng = random.Random(4)
    make = lambda x: " ".join(rng.choices(words[x], k=12))
    model = language.train(spark.createDataFrame([(make(x), x) for x in words for _ in range(30)], "text string, lang string"))
    rows = [(f"http://h{i % 5}.{x}.example/", f"<html lang={x}><p>{make(x)}", x) for x in words for i in range(20)]
    rows += [("http://h1.de.example/", None, "de"), (None, '<html lang="de">', "de")]
    found = language.identify(spark.createDataFrame(rows, "url string, html string, want string"), model).collect()
    assert len(found) == len(rows) and all(r["lang"] == r["want"] for r in found)


def test_languages_without_labelled_documents(spark):
    words = {"en": "the of and with house".split(), "fr": "le de et avec maison".split()}
    labelled = spark.createDataFrame([(" ".join(w * 20), x) for x, w in words.items()], "text string, lang string")
    italian, english = "casa con gli della sono " * 5, "the house and the " * 5
    rows = [(f"<html lang=it><p>{italian}", "it"), (f"<html lang=it><p>{english}", "en"), (f"<html lang=en><p>{english}", "en")]
    pages = spark.createDataFrame([("http://a.example/", *r) for r in rows], "url string, html string, want string")
    assert all(r["lang"] == r["want"] for r in language.identify(pages, language.train(labelled)).collect())
    found = language.identify(pages, language.train(labelled.filter("false"))).collect()
    assert [(r["lang"], r["text_lang"]) for r in found] == [("it", None), ("it", None), ("en", None)]
    assert language.identify(pages.filter("false"), language.train(labelled)).count() == 0


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.createDataFrame([(t,) for t in ["copy"] * 500 + [f"t{i}" for i in range(300)] + [None]], "text string")
    first, again = (sorted(r["text"] for r in sample_texts(rows.repartition(n), "text", 50).collect()) for n in (1, 7))
    assert first == again and len(set(first)) == 50
    assert sample_texts(rows, "text", 1000).count() == 301 and sample_texts(rows.filter("false"), "text", 5).count() == 0
