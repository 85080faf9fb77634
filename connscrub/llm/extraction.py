"""Main text of web pages by the consensus of their hosts.

Pages of a host share a template. Every page scores its containers and votes for
the path of the best one, written as tags and classes; Spark counts the votes per
host, and each page is extracted again from the host's winning path. A page whose
advert is longer than its article is thus still read in the right place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscrub.llm.skew import lookup
from connscrub.operators.joins import MAX_BROADCAST_ROWS
from connscrub.session import materialise, new_run_dir

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |</?[a-zA-Z!?][^>]*>""", re.S | re.I | re.X)
LABEL = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# These may end themselves, as in <svg/>.
FOREIGN = frozenset(("svg", "math"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Text runs on through these; every other tag ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
# A new one of these ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("body div article section main td center".split())
LISTS = frozenset(("ul", "ol", "table"))
# What is whole in itself: an article is never cut to one of its parts.
WHOLE = frozenset(("article", "main"))
# What a container's text counts for the one around it: siblings with a ninth of its text or more make the parent win.
PARENT_SHARE = 0.9
# Never part of the main text.
DROPPED_TAGS = frozenset("""nav header footer aside button select menu dialog object audio video canvas head svg math template
    noscript""".split())
DROPPED_NAMES = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs byline comment
    comments complementary contentinfo consent cookie cookies disqus disclaimer footer form gdpr header login masthead menu modal
    nav navbar navigation newsletter notice notification outbrain pager pagination popup promo promotion related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe subscription taboola toolbar widget""".split())

# These say where a part of the page stands or how it is laid out, not what it is: `comments-area` are comments.
LAYOUT_WORDS = frozenset("""area bar block bottom box buttons container inner items left links list posts primary right secondary section
    top wrap wrapper""".split())
# `has-sidebar` and `no-comments` describe what an element contains, not the element.
ABOUT_CONTENT = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def named_as_dropped(name: str) -> bool:
    """Whether a class, id or role is on the list of dropped names, whole or by its last part that isn't about layout."""
    if name in DROPPED_NAMES:
        return True
    parts = [p for p in re.split(r"[-_:]|\d+(?:x\d+)?", name) if p]
    if not ABOUT_CONTENT.isdisjoint(parts):
        return False
    return next((p for p in reversed(parts) if p not in LAYOUT_WORDS), "") in DROPPED_NAMES


class Page:
    """The blocks of text on a page, outside of what is never main text, and the containers they lie in.

    Elements are numbered as they open, so a parent comes before its children and
    everything about a whole subtree is summed up in one pass, however deep it is.
    Containers with the same tags and classes on the way to them are one path.
    """

    def __init__(self, html: str):
        self.parent, self.path, self.marked, self.article = [0], [0], [False], [False]  # by element; the first is the page itself
        self.above, self.names = [0], [""]  # by path
        self.known: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.read(html)
        if any(self.marked):
            hidden = self.hidden()
            self.blocks = [block for block in self.blocks if not hidden[block[0]]]

    def read(self, html: str) -> None:
        stack = [("", 0, False, 0)]  # tag, element, dropped, place of the nearest container or list
        places: dict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
        held: list[str] = []
        linked, links, at = 0, 0, 0

        def end_block() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(held)).split())
            if text:
                self.blocks.append((stack[-1][1], text, linked))
            held.clear()
            linked = 0

        def close(place: int) -> None:
            while len(stack) > place:
                places[stack.pop()[0]].pop()

        for token in TOKEN.finditer(html):
            if token.start() > at and not stack[-1][2]:
                held.append(html[at:token.start()])
                linked += (token.start() - at) * (links > 0)
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                end_block()
            elif tag == "a":
                links = 0 if token["end"] else 1
            attributes = token["attributes"]
            if tag in VOID or tag in INLINE or (tag in FOREIGN and attributes.endswith("/")):
                continue
            opened = places[tag][-1] if places[tag] else 0
            if token["end"]:
                if opened:
                    close(opened)
                continue
            if tag in SELF_CLOSING and opened and stack[-1][3] <= opened:
                close(opened)
            _, around, dropped, fence = stack[-1]
            places[tag].append(len(stack))
            if tag in CONTAINERS or tag in LISTS:
                fence = len(stack)
            stack.append((tag, self.open(tag, attributes, around), dropped or tag in DROPPED_TAGS, fence))
        if not stack[-1][2]:
            held.append(html[at:])
        end_block()

    def open(self, tag: str, attributes: str, around: int) -> int:
        """Number a new element within another."""
        labels = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in LABEL.finditer(attributes)] if attributes else []
        by_name = tag != "body" and tag not in HEADINGS and any(named_as_dropped(word) for _, names in labels for word in names.split())
        path = self.path[around]
        if tag in CONTAINERS:
            classes = next((names for kind, names in labels if kind == "class"), "")
            name = ".".join([tag, *sorted(re.sub(r"\d+", "0", classes).split())])
            path = self.known.setdefault((path, name), len(self.names))
            if path == len(self.names):
                self.above.append(self.path[around])
                self.names.append(name)
        self.parent.append(around)
        self.path.append(path)
        self.marked.append(by_name or tag == "form")
        self.article.append(tag in WHOLE)
        return len(self.parent) - 1

    def hidden(self) -> list[bool]:
        """For each element, whether it lies in a form or an element with a dropped name.

        Such an element stays if it holds the page's article or most of its text. The
        page's article is the longest such element, if it is longer than all text
        outside of marked elements. Only a page without any is judged by where most
        of its text is, so that many comments don't displace an article.
        """
        inside = [0] * len(self.parent)
        for element, text, linked in self.blocks:
            inside[element] += max(0, len(text) - linked)
        clear = inside.copy()  # without what lies in marked elements further in
        for element in range(len(inside) - 1, 0, -1):
            inside[self.parent[element]] += inside[element]
            if not self.marked[element]:
                clear[self.parent[element]] += clear[element]
        articles = [e for e, article in enumerate(self.article) if article and clear[e]]
        kept = set()
        if not articles:
            kept = {e for e, size in enumerate(inside) if 2 * size > inside[0]}
        elif clear[longest := max(articles, key=clear.__getitem__)] > clear[0]:
            while longest:
                kept.add(longest)
                longest = self.parent[longest]
        out = [False]
        for element in range(1, len(inside)):
            out.append(out[self.parent[element]] or (self.marked[element] and element not in kept))
        return out

    def best_path(self) -> str | None:
        """The container with the most text outside of links, or the article or main element around it; None without text.

        Text counts for the containers around its own too, a little less at each
        level, so the common parent of an article's parts beats the longest part.
        Nothing counts beyond an article or main element: that is whole in itself.
        """
        if not self.blocks:
            return None
        score = [0.0] * len(self.names)
        for element, text, linked in self.blocks:
            score[self.path[element]] += max(0, len(text) - 2 * linked)
        whole = [name.split(".")[0] in WHOLE for name in self.names]
        for path in range(len(score) - 1, 0, -1):
            if not whole[path]:
                score[self.above[path]] += PARENT_SHARE * score[path]
        best = max({self.path[element] for element, _, _ in self.blocks} | set(self.above), key=lambda path: (score[path], -path))
        names, ends = [], 0
        while best:
            names.append(self.names[best])
            ends = ends or (whole[best] and len(names))
            best = self.above[best]
        return ">".join(["", *names[max(ends - 1, 0):][::-1]])

    def within(self, path: str | None) -> list[str]:
        """The texts in the containers of a path; none if the page lacks it."""
        if path is None:
            return []
        at = 0
        for name in path.split(">")[1:]:
            if (at := self.known.get((at, name), 0)) == 0:
                return []
        inside = [at == 0]
        for p in range(1, len(self.names)):
            inside.append(p == at or inside[self.above[p]])
        return [text for element, text, _ in self.blocks if inside[self.path[element]]]


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path that most pages of each host vote for: (host, path)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [Page(html or "").best_path() for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select("host", "html").mapInArrow(run, "host string, path string").filter("path IS NOT NULL")
    return (
        votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
        .groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")).select("host", "best.path")
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): adds `text` and `path`, the container it comes from.

    Blocks are joined by one space, white space within them is one space. A page
    that lacks its host's path is read from its own best container. Null or
    empty pages give an empty text; pages without a host share one.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    paths = materialise(host_paths(hosted), new_run_dir(pages.sparkSession, "host-paths"))
    few = paths.count() <= MAX_BROADCAST_ROWS  # then the pages needn't move
    voted = hosted.join(F.broadcast(paths), "host", "left") if few else lookup(hosted, paths, ["host"], salts=64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, paths = [], []
            for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True):
                page = Page(html or "")
                found = page.within(path)
                if not found:
                    path = page.best_path()
                    found = page.within(path)
                texts.append(" ".join(found))
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(paths, pa.string())],
                names=["page_id", "url", "text", "path"])

    return voted.select(F.col("page_id").cast("long"), "url", "html", "path").mapInArrow(
        run, "page_id long, url string, text string, path string")
