"""Archives and page extraction; pages and damage are made up for the test."""

import gzip
import hashlib
import time

import pytest

from tessera.llm.extraction import extracted, main_text
from tessera.llm.warc import archived_pages, quarantined, read_archives, salvage

LONG = "é<p>" * 400


def record(n, body=b"hello", kind="resource"):
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{n}>\r\nWARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def found(data):
    pieces = list(salvage(data))
    return [int(p.headers["warc-record-id"][10:-1]) for p in pieces if not p.problem], [(p.offset, p.length) for p in pieces if p.problem]


def test_pages_come_back_from_archives(spark):
    rows = [(1, "u", LONG), (5, "u", LONG), (3, None, LONG), (2, "u\r\nX: 1", "short"), (4, "u", "short"), (6, "u", None), (7, "u", "a\r\n\r\nWARC/1.1\r\nb"), (8, "u", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(pages).collect()}
    for page, _, html in rows:
        data, again = (html or "").encode(), html == LONG and page != 5
        assert got[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 5 if again else None)
    assert archived_pages(pages.limit(0)).count() == 0


def test_damaged_files_lose_only_the_damaged_records(spark, tmp_path):
    records = [record(n, bytes([65 + n]) * 50) for n in range(5)]
    start = len(records[0]) + len(records[1])
    broken = records[:2] + [records[2].replace(b"C" * 50, b"C" * 49 + b"x")] + records[3:]
    assert found(b"".join(broken)) == ([0, 1, 3, 4], [(start, len(records[2]))])
    assert found(b"".join(records)[:-20]) == ([0, 1, 2, 3], [(4 * len(records[0]), len(records[4]) - 20)])
    members = [gzip.compress(r, mtime=0) for r in records]
    damaged = bytearray(members[1])
    damaged[40] ^= 255
    assert found(b"".join(members)) == ([0, 1, 2, 3, 4], [])
    assert found(b"".join([members[0], bytes(damaged), *members[2:]])) == ([0, 2, 3, 4], [(len(members[0]), len(members[1]))])
    assert found(b"") == ([], []) and found(b"junk")[0] == []
    # Compressed payloads in a plain file are not its members, even where its first line is damaged.
    plain = [record(n, gzip.compress(b"page %d" % n, mtime=0)) for n in range(5)]
    assert found(b"X" + b"".join(plain)[1:]) == ([1, 2, 3, 4], [(0, len(plain[0]))])
    (tmp_path / "a.warc").write_bytes(b"".join(broken))
    assert [(r.offset, r.length) for r in quarantined(read_archives(spark, str(tmp_path))).collect()] == [(start, len(records[2]))]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav>menu</nav>", ""), ("just text", "just text"), ("a &lt;b&gt; &amp; c<br>d", "a <b> & c d"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One,  two\n three.<p><b>Bold</b> end</article><footer>(c)</footer>", "Title\nOne, two three.\nBold end"),
    ("<div class='cookie-notice'>We, use, cookies, a, lot</div><div id=main><p>First long paragraph, with commas, here.</p><div class=ad>Buy</div>"
     "<ul><li>x<li>y</ul><form>name<input></form></div><div class=comments><p>Great, really, great, post, yes</p></div><script>if (a<b) {'</p>'}</script>",
     "First long paragraph, with commas, here.\nx\ny"),
    ("<article><p>One <svg><title>icon</title><path d=x></svg>line <button>Share <b>now</b></button>stays <svg/>whole.</p><p>Next</p></article>", "One line stays whole.\nNext"),
    ("<article><p>Before <button>never closed <p>inside</p></article><p>After</p>", "Before\nAfter"),
    ("<div class='content has-sidebar'><p>The whole article, in a wrapper.</p><div class=sidebar>Ads</div></div>", "The whole article, in a wrapper."),
    ("<div class='elementor-widget-container'><article><p>Short.</p></article></div><div class=comments>Longer than the article is.</div>", "Short."),
    ("<article><div class=widget-container><p>One.</p></div><div class=widget-container><p>Two.</p></div><div class=ad>Buy</div></article>", "One.\nTwo."),
    ("<main><h1>Title</h1><section>" + "<p>One, two, three.</p>" * 9 + "</section><section><p>The end.</p></section><div><a href=x>More</a></div></main>",
     "\n".join(["Title", *["One, two, three."] * 9, "The end."])),
    ("<div><div class=row><div><p>One, two, three, four.</p><p>More, and more.</p></div><div><p>Beside.</p></div></div><div class=row><div><p>Second row.</p></div></div></div>",
     "One, two, three, four.\nMore, and more.\nBeside.\nSecond row."),
    ("<body><div><h1>Boxed title</h1></div><div><div><p>One, two, three.</p></div></div><div><a href=x>More</a></div></body>", "Boxed title\nOne, two, three."),
    ("<p>text</p><!-- never > closed <p>no</p", "text"),
    ("<article><p>a <noscript><div>no script</div></noscript>b</noscript> c</p></article>", "a b c")])
def test_main_text(html, text):
    assert main_text(html) == text


def test_whole_long_pages_are_read(spark):
    page = "<html><body><article>" + "".join(f"<p>paragraph {i}, text</p>" for i in range(20_000)) + "</article></body></html>"
    df = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extracted(df).collect()}
    assert got[1].text.count("\n") == 19_999 and got[1].n_chars == len(got[1].text) and got[2].text == "" and got[2].n_chars == 0
    assert extracted(df.limit(0)).count() == 0


@pytest.mark.parametrize("html, size", [("a <b " * 200_000, 999_999), ("<div>x" * 20_000, 39_999), ("<div>" * 20_000 + "x", 1), ("</p></div><p>x" * 20_000, 39_999), ("<a \"" * 200_000 + ">x", 1)])
def test_broken_pages_take_little_time(html, size):
    began = time.process_time()
    assert len(main_text(html)) == size
    assert time.process_time() - began < 10
