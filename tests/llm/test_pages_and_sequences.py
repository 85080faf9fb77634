"""Web pages, archives, URL lists and token sequences: exact round trips and plain Python versions."""

import base64
import datetime as dt
import gzip
import hashlib
import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from connscrub.llm import extraction, jobs, packing, url_filter, warc
from tests.llm.odd import documents, prose, texts

PAGES = "page_id long, url string, html string, text string, host string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], PAGES)


# Extraction

def test_main_text_leaves_out_everything_around_the_article(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
        <div class="cookie-notice">We use cookies</div><header>Site</header><main><article><h1>A  title</h1>
        <p>One &amp; <b>t</b>wo<br>three<p>four&nbsp;five<script>var x = "</p>";</script><form>Your name</form>
        <div class="comments"><p>First!</p></div></article></main><aside>More</aside><footer>End</footer>"""
    got = extraction.extract_text(pages(spark, [(1, "http://a.example/1", html), (2, None, None), (3, "http://a.example/2", "<p>")])).collect()
    assert {r.page_id: r.text for r in got} == {1: "A title One & two three four five", 2: "", 3: ""}


def test_the_host_outvotes_a_page_with_a_long_box(spark):
    page = '<body><div class="x{}">{}</div><div class="story s{}"><p>{}</p></div></body>'
    rows = [(i, f"https://h.example/{i}", page.format(i, "box " * (200 if i == 0 else 2), i, f"text {i} " * 20)) for i in range(6)]
    got = {r.page_id: r.text for r in extraction.extract_text(pages(spark, rows)).collect()}
    assert got == {i: " ".join([f"text {i}"] * 20) for i in range(6)}
    assert extraction.extract_text(pages(spark, [])).isEmpty()


def main_text(html):
    page = extraction.Page(html)
    return page.within(page.best_path())


def test_an_article_in_sibling_sections_is_whole():
    page = """<body><div class="page"><div class="content"><section class="intro"><p>{}</p></section><section class="body"><p>{}</p></section></div>
        <div class="tags">x y</div></div></body>"""
    intro, body = prose(1, 60), prose(2, 200)
    assert main_text(page.format(intro, body)) == [intro, body]
    assert main_text(f"<body><article><div><p>{body}</div></article><div class=more><p>{intro}</div></body>") == [body]


def test_ordinary_markup_hides_no_article():
    story = prose(1, 100)
    for before in ("<svg/>", "<svg class='icon' />", "<math />", "<svg><path d='x'/><title>logo</title></svg>", "<div><svg></div>", "<noscript>on</noscript>"):
        assert main_text(f"<body>{before}<div class=post><p>{story}</p></div></body>") == [story], before
    form = f"<form id=aspnetForm method=post><nav>Menu</nav><{{0}}><p>{story}</p><form class=reply>Your name</form></{{0}}></form>"
    for tag in ("article", "div"):
        assert main_text(f"<body>{form.format(tag)}</body>") == [story], tag


def test_deeply_nested_pages_take_no_longer():
    story = prose(1, 100)
    started = time.perf_counter()
    for opening in ("<div>", "<div class=ad>", "<div><p>", "<x><li>", "<svg>", "<form>"):
        assert extraction.Page(opening * 20_000 + story).best_path() is not None or opening == "<svg>"
    assert main_text("<div>" * 20_000 + story) == [story]
    assert time.perf_counter() - started < 7


def test_names_drop_boxes_but_never_the_article():
    def texts_of(html):
        return [text for _, text, _ in extraction.Page(html).blocks]

    story = prose(1, 100)
    for open_tag in ("div class='content has-sidebar'", "article class='post no-comments'", "div class=sidebar", "div id=content-widget",
                     "div class=widget><article", "article class=widget"):
        page = f"<body><{open_tag}><h2 class='section-header'>Title</h2><p>{story}</p><div class='comments-area'>First!</div></div></body>"
        assert texts_of(page) == ["Title", story], open_tag
    boxes = "".join(f"<div class='{name}'>box</div>" for name in ("ad", "ad-300x250", "cookie-notice", "related-posts", "sidebar2", "x share"))
    assert texts_of(f"<body>{boxes}<p>{story}</p><p class='search-engines'>kept</p></body>") == [story, "kept"]
    comments = f"<div id=comments><article class=comment-body>{prose(2, 30)}</article><p>{story * 3}</p></div>"
    assert texts_of(f"<body><div class=entry>{story}</div>{comments}</body>") == [story]


# WARC

def test_archives_give_back_every_payload(spark, scratch):
    big = prose(1, 500)
    rows = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (3, "http://c", None), (4, "http://d", None), (5, "http://e", "é" * 30),
            (None, "http://f", big), (7, "http://g", "".join(map(str, range(3_000_000))))]
    warc.write_archives(pages(spark, rows), f"{scratch}/warc")
    got = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert len(got) == len(rows) and {r.problem for r in got} == {None}
    by = {r.record_id: r for r in got}
    for page_id, _, html in rows:
        r, payload = by[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == big and page_id != 1
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:1>") if revisit else ("response", None))
        assert revisit or bytes(r.payload) == payload


def test_reader_reports_damage_and_goes_on():
    good = [warc.record(i, f"http://x/{i}", b"p" * 500, hashlib.sha256(b"p" * 500).hexdigest(), None, "2000-01-01T00:00:00Z") for i in range(3)]
    broken = bytearray(good[1])
    broken[len(broken) // 2] ^= 0xFF
    found = list(warc.read_records(good[0] + bytes(broken) + good[2] + good[0][:-20]))
    assert [f.problem is None for f in found] == [True, False, True, False]
    assert gzip.decompress(good[0] + good[2]).count(b"WARC/1.1") == 2


def test_digests_of_any_usual_kind_are_checked():
    data = b"a page"
    sha1 = base64.b32encode(hashlib.sha1(data).digest()).decode()
    for sound in (f"sha1:{sha1}", f"SHA-1:{sha1}", f"sha256:{hashlib.sha256(data).hexdigest()}", "md5:" + hashlib.md5(data).hexdigest().upper(), ""):
        assert warc.agrees(sound, data), sound
    assert not warc.agrees(f"sha1:{sha1}", b"another") and not warc.agrees("sha256:00", data)
    found = warc.Record(0, {"warc-type": "response", "warc-payload-digest": f"sha1:{sha1}"}, b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + data)
    assert warc.as_row("x", found)["problem"] is None


# URL lists

def test_captures_are_judged_by_the_lists_of_their_time(spark):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    log = [("bad", "EVIL.example", True, day(2)), ("bad", "evil.example", False, day(5)), ("bad", "Evil.example", True, day(8)),
           ("adult", "sub.evil.example/x", True, day(0)), (None, "evil.example", True, day(0)), ("bad", None, True, day(0))]
    seen = [("http://sub.evil.example/x/y?q", day(n)) for n in range(10)] + [("http://other.example", day(3)), (None, day(3)), ("http://evil.example", None)] * 2
    entries = spark.createDataFrame(log, "list_name string, key string, listed boolean, listed_at timestamp")
    captures = spark.createDataFrame([(*s, "clash") for s in seen], "url string, fetched_at timestamp, lists string")
    got = url_filter.judge_captures(captures, entries).collect()
    assert len(got) == len(seen)
    for r in got:
        listed = r.url and "sub" in r.url
        n = (r.fetched_at - day(0)).days if r.fetched_at else 0
        assert r.lists == ((["adult"] + (["bad"] if 2 <= n < 5 or n >= 8 else [])) if listed else []) and r.blocked == bool(listed)


# Packing

def test_every_token_has_one_place(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, t) for i, (_, t) in enumerate([*texts(), (0, "<|endoftext|> it's  12\n\n x"), (0, "a" + " " * 2_000_000 + "b")])]
    ids = {i: np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    got = packing.pack(documents(spark, rows), packing.read_vocabulary(), 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids == ids[r.doc_id][r.start:r.start + r.length].tolist()
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, parts in by_doc.items():
        parts.sort()
        assert [p[0] for p in parts] == list(range(len(parts))) and all(p[2] == 256 for p in parts[1:])
        assert [p[1] for p in parts] == np.cumsum([0, *(p[2] for p in parts)]).tolist()[:-1] and sum(p[2] for p in parts) == len(ids[i])
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)]).tolist()[:-1] and sum(p[1] for p in parts) <= 256
    assert set(by_doc) == set(ids)


def test_checksums_are_those_of_the_packed_ids(spark, scratch):
    docs = documents(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    place = ["doc_id", "piece", "start", "length"]
    packed = packing.pack(docs, packing.read_vocabulary()).select(*place, "ids").collect()
    got = jobs.pack_documents(spark, scratch).select(*place, "ids_crc32").collect()
    assert Counter(map(tuple, got)) == Counter((*r[:4], zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in packed)


def test_bin_completion_beats_best_fit_where_that_wastes_space():
    counts = np.bincount([6, 5, 5, 4, 3, 3, 2, 2], minlength=11)  # 30 tokens fit three sequences of 10
    assert sum(n for _, n in packing.complete_bins(counts, 10)) == 3
    many = np.bincount(np.random.default_rng(0).integers(1, 65, 5000), minlength=65)
    plan = packing.complete_bins(many, 64)
    used = np.zeros(65, int)
    for lengths, times in plan:
        assert sum(lengths) <= 64
        np.add.at(used, list(lengths), times)
    assert (used == many).all() and sum(n for _, n in plan) <= 1.01 * (many * np.arange(65)).sum() / 64 + 1


# The pipeline

def test_stages_keep_the_columns_and_drop_copies(spark, scratch):
    docs = documents(spark, [*texts(), *[(50 + i, prose(50 + i, 300)) for i in range(20)], *[(80 + i, prose(50, 300)) for i in range(5)]])
    columns, kept = docs.columns, docs
    spark.createDataFrame([(50, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{n}")
        kept = spark.read.parquet(f"{scratch}/{n}")
        assert kept.columns == columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert set(range(50, 70)) <= set(ids) and not set(range(80, 85)) & set(ids) and len(ids) == len(set(ids))


def fewest_by_trying_all(items, capacity):
    best = len(items)

    def go(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            others = list(rooms)
            others.remove(room)
            go(rest[1:], [*others, room - rest[0]])
        go(rest[1:], [*rooms, capacity - rest[0]])

    go(sorted(items, reverse=True), [])
    return best


def test_bin_completion_finds_the_fewest_sequences():
    random = np.random.default_rng(1)
    for case in range(60):
        capacity = int(random.integers(10, 60))
        least, most = (1, capacity) if case % 2 else (capacity // 5 + 1, capacity // 2)
        items = random.integers(least, most + 1, 9).tolist()
        counts = np.bincount(items, minlength=capacity + 1)
        plan = packing.complete_bins(counts, capacity)
        placed = np.bincount([n for lengths, times in plan for n in lengths * times], minlength=capacity + 1)
        assert placed.tolist() == counts.tolist() and all(sum(lengths) <= capacity for lengths, _ in plan)
        fewest = fewest_by_trying_all(items, capacity)
        assert packing.least_sequences(counts, capacity) <= fewest == sum(times for _, times in plan)
