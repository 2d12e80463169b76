"""Main text, URL verdicts and WARC round trips of web pages."""

import gzip
import hashlib
import io
import time
from collections import Counter

import numpy as np
import xxhash

from fraudlane.llm.html_text import main_text, with_main_text
from fraudlane.llm.urls import judge_urls
from fraudlane.llm.warc import archived_payloads, page_records, read_records, read_warc, write_warc

PROSE = "It was the best of the days that we had in the old house by the sea, and all of us were there."
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="<p>{PROSE}</p>";</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="cookie-notice">{PROSE}</div><!-- <p>hidden</p> --><article><h1>A &amp; B</h1><p>{PROSE}<p>Short&nbsp;one<br>with   <b>bo</b>ld
<div class="ad"><p>{PROSE}</p></div><p>Last &lt;words&gt; &#233;</article><aside><p>{PROSE}</p></aside>
<section id="comments"><article><p>{PROSE}</p></article></section><form>{PROSE}</form><footer>&copy; me</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == f"A & B {PROSE} Short one with bold Last <words> é"


def test_page_without_article_element():
    page = f"<div><a href=a>One</a> <a href=b>Two</a></div><h1>Title</h1><div>{PROSE}</div><div>Short.</div><div class=footer>{PROSE}</div>"
    assert main_text(page) == f"Title {PROSE} Short."


def test_wrappers_are_no_chrome():
    for names in ("elementor-widget elementor-widget-container", "content-sidebar-wrap", "comments-open"):
        assert main_text(f'<div class="{names}"><p>{PROSE}</p></div><div class="site-footer">{PROSE}</div>') == PROSE
    teaser = f"<aside><article>{PROSE} Teaser</article></aside><ol class=comment-list><li><article>{PROSE} Reply</article></ol>"
    for page in ("<form><article>{}</article>{}</form>", "<div class=widget><main>{}</main></div>{}", '<article class="post share" aria-label="Related">{}</article>{}', "<div><div>{}</div></div>{}"):
        assert main_text(page.format(PROSE, teaser)) == PROSE


def test_languages_without_stop_words():
    polish = "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy starym moście, żeby wspólnie posprzątać brzeg rzeki przed świętem."
    japanese = "昨日の夕方、町の人々は古い橋のそばに集まり、祭りの前に川岸を一緒に掃除しました。"
    links = "<div>" + "<a href=x>Strona główna wiadomości</a> " * 9 + "</div>"
    for text in (polish, japanese):
        assert main_text(f"{links}<div>{text}</div><div class=footer>{text}</div>") == text
        assert main_text(f'<html lang="pl">{links}<div>{text}</div><div>{PROSE}</div>') == f"{text} {PROSE}"
    assert main_text(f"<div>{PROSE}</div><div>{polish}</div>") == PROSE


def test_stray_quotes_cost_no_text():
    for stray in ("<p title=don't>", '<img alt="5" wide" src="x"><p>', "<p class='a'b'>", '<p data-x="a>b">', "<p =''>", "<p a = 'x > y'>", '<p a=b"c>'):
        assert main_text(f"<article><p>{PROSE}</p>{stray}{PROSE}</p><p>{PROSE}</p></article>") == " ".join([PROSE] * 3)
    assert main_text(f'<article><p>{PROSE}</p><i title="x>Word</i> <p>{PROSE}</p></article>') == f"{PROSE} Word {PROSE}"  # no other quote closes it
    assert main_text(f'<article><p>{PROSE}</p><i title="x>Word</i><p class="y">{PROSE}</p></article>') == f"{PROSE} {PROSE}"  # the next one does
    menu = "<a href=http://a.com/>Home page of ours</a> " * 5
    assert main_text(f"<div>{menu}</div><div>{PROSE}</div>") == PROSE


def test_time_grows_with_page_size():
    for page in ("<div>" * 30_000 + "</p>" * 30_000, "<b>" * 30_000 + "<div></div>" * 30_000, "<a b='" * 30_000, "<" * 60_000, "<p a=" * 30_000):
        start = time.process_time()
        main_text(page)
        assert time.process_time() - start < 5


def test_odd_pages(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "<p", 5), (4, "<article><p>cut &am", 5), (5, "<script>x", 5), (6, "<article>" + "<p>a b" * 20_000, 5)]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in with_main_text(spark.createDataFrame(rows, "page_id bigint, html string, text int")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("cut &am", 7), 5: ("", 0), 6: (" ".join(["a b"] * 20_000), 79_999)}


def test_url_rules(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://b.www.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/fr/a://b": ("x.net", "/fr/a://b", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, None),
        "http://a.com?x=/": ("a.com", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    got = judge_urls(spark.createDataFrame([(u, 1) for u in urls], "url string, host int")).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule, verdict = urls[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_models_tell_urls_apart(spark):
    known = [(f"http://s{i}.com/story-{i}", 1) for i in range(300)] + [(f"http://s{i}.net/fr/casino-{i}", 0) for i in range(300)]
    new = [("http://s5.org/story-17", "allow"), ("http://s5.org/fr/casino-17", "block")]
    got = judge_urls(spark.createDataFrame([u[:1] for u in known + new], "url string")).where("rule IS NULL").collect()
    assert {(r["url"], r["verdict"]) for r in got} == set(new)


def test_url_models_count_every_context(spark):
    rng = np.random.default_rng(6)
    names = ["".join(map(chr, rng.integers(97, 123, 40))) for _ in range(3000)]
    urls = [f"http://{name}.{('com/', 'net/fr/', 'org/')[i % 3]}" for i, name in enumerate(names)]
    counts = [Counter(), Counter()]

    def steps(url):
        text = "\0" * 5 + url + "\1"
        return [[(text[at - k : at], text[at]) for k in range(6)] for at in range(5, len(text))]

    for i, url in enumerate(urls):
        if i % 3 < 2 and np.uint64(xxhash.xxh64_intdigest(url.encode(), 42)).astype(np.int64) % 10 < 8:
            for step in steps(url):
                counts[1 - i % 3].update([x for context, c in step for x in (context, (context, c))])

    def likelihood(url, seen):
        total = 0.0
        for step in steps(url):
            chance = 1 / 256
            for context, c in step:
                chance = (seen[context, c] + 2 * chance) / (seen[context] + 2)
            total += np.log(chance)
        return total / (len(url) + 1)

    got = {r["url"]: r["accept_chance"] for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).where("rule IS NULL").collect()}
    z = np.log([got[u] / (1 - got[u]) for u in urls[2::3]])
    want = np.array([likelihood(u, counts[1]) - likelihood(u, counts[0]) for u in urls[2::3]])
    assert np.allclose(np.polyval(np.polyfit(want, z, 1), want), z, atol=1e-6)  # the curve's argument is linear in the score


def test_warc_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 60
    pages = [(1, "http://a/ b\n", long), (7, None, long), (3, "http://c", long), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (8, "u", "x" * 1000), (9, "u", "x" * 999)]
    path = str(tmp_path / "archive")
    write_warc(page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"), "page_id", "url", "html"), path)
    got = {r["id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in archived_payloads(spark, path).collect()}
    revisits = {1: 7, 3: 7}
    for i, _, html in pages:
        raw = (html or "").encode()
        assert got[i] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if i in revisits else "response", revisits.get(i))
    assert len(got) == len(pages)
    one = read_warc(spark, path).where("record_type = 'response' AND target_uri IN ('http://c', 'u')")
    assert one.count() == 5 and read_warc(spark, path).where("target_uri IS NULL").count() == 1


def test_archive_of_pages_without_or_with_repeated_ids(spark, tmp_path):
    long, other = "l" * 2000, "o" * 2000
    pages = [(None, "u", long), (2, "u", long), (2, "u", long), (1, "u", long), (None, "u", "short"), (2, "u", other), (0, "u", other)]
    path = str(tmp_path / "archive")
    write_warc(page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"), "page_id", "url", "html"), path)
    got = Counter((r["id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in archived_payloads(spark, path).collect())
    assert got == Counter([(None, 2000, "response", None), (2, 2000, "response", None), (2, 2000, "response", None), (1, 2000, "revisit", 2),
                           (None, 5, "response", None), (2, 2000, "response", None), (0, 2000, "revisit", 2)])


def test_reader_skips_unwanted_payloads():
    class Stream(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += size
            return super().read(size)

    record = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    raw = (record.format("response", 500, "a" * 500) + record.format("request", 3, "abc")).encode()
    stream = Stream(raw)
    assert [r[-1] for r in read_records(stream, {"record_type": {"request"}})] == [b"abc"] and stream.taken == 3
    assert len(list(read_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(raw))), {}))) == 2
