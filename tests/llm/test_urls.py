"""URL decisions on made-up pages whose redirects and canonical links make them aliases."""

from pressmetrics.llm.url_blocking import url_verdicts

SCHEMA = "page_id long, url string, html string, rule int"


def canonical(to):
    return f'<html><link rel="canonical" href="{to}"></html>'


def redirect(to):
    return f'<meta http-equiv="refresh" content="0; url={to}">'


def test_decisions_reach_aliases(frame):
    # (url, html, rule, verdict); the pages are made up for the test.
    pages = [
        ("http://Shop.example.com/de/a", None, "com/de/", "block"),
        ("http://mirror.net/1", redirect("http://mirror.net/2"), None, "block"),       # two steps from a blocked page
        ("http://mirror.net/2", canonical("http://shop.example.com/de/a"), None, "block"),
        ("http://www.mirror.net/1/?utm_source=x#top", "", None, "block"),              # the same page, written otherwise
        ("http://free.org/x", canonical("http://shop.example.com/de/b"), "org/", "allow"),  # a rule by name comes first
        ("http://both.net/1", canonical("http://free.org/y"), None, "allow"),          # an allowed and a blocked alias
        ("http://both.net/1", redirect("http://shop.example.com/de/c"), None, "allow"),
        ("http://example.org/es/1", canonical("2"), "example.org/es/", "block"),       # a relative link
        ("http://lone.net/", None, None, "allow"),
        ("no address", canonical("http://shop.example.com/de/a"), None, "allow"),
        (None, canonical("http://shop.example.com/de/a"), None, "allow"),
    ]
    pages.append(pages[1])
    rows = [(i, url, html, 1) for i, (url, html, *_) in enumerate(pages)]
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_verdicts(frame(rows, SCHEMA)).collect()}
    assert found == {i: (rule, verdict) for i, (_, _, rule, verdict) in enumerate(pages)}
    assert url_verdicts(frame([], SCHEMA)).count() == 0
