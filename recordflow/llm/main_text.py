"""Main text of web pages, without the parts that surround it.

Markup tells most of it: a page with an article keeps the article's own blocks.
Pages without one are compared with the other pages of their host. The words of
many pages are joined and their suffixes sorted, which brings equal runs of words
next to each other. A block made up of long runs that other pages hold as well
is part of the site, not of the page.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import filled, steps
from recordflow.sources.storage import materialize

# Elements that start and end a block of text; all others run on within it.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr "
    "html iframe legend li main menu nav ol option p pre search section select summary table tbody td textarea tfoot th thead title tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag that ends an open element of the same list.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
# Elements that never hold main text, and those that hold no text at all.
ASIDE = frozenset("aside button dialog footer form menu nav search select textarea".split())
SILENT = frozenset("audio canvas head iframe math noscript object script style svg template title video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class names and ids of menus, notices, adverts, forms and reader comments.
NAMES = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice notices overlay pager pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split()
)
# Words of a run that counts as repeated; a power of two.
RUN = 8
# Bytes of text whose suffixes one task sorts at once.
SORTED_BYTES = 8 << 20
MAIN, REST, SITE = range(3)

# Elements whose content is plain text up to their own end tag.
RAW = frozenset("iframe noscript script style textarea title".split())
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
# The same for pages where a quote never ends.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++))?""")


class Page:
    """Blocks of a page in order, each with where it stands: in an article, elsewhere, or in a part of the site."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int, int]] = []
        self.count: dict[str, int] = {}
        self.has_article = False
        self.state = (REST, False)
        self.texts: list[list[str]] = [[], [], []]
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        at, tags = 0, TAG
        while at < len(html):
            start = html.find("<", at)
            self.add(html[at : start if start >= 0 else len(html)])
            if start < 0:
                return
            tag = tags.match(html, start)
            if tag is None and html[start + 1 : start + 2].isalpha() and tags is TAG:
                tags = PLAIN_TAG
                tag = tags.match(html, start)
            if tag:
                at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self.end_tag(name)
                    continue
                self.start_tag(name, tag[3])
                if name in RAW:
                    end = re.compile(f"</{name}", re.I).search(html, at)
                    self.add(html[at : end.start() if end else len(html)])
                    at = end.start() if end else len(html)
            elif html.startswith(("<!", "<?", "</"), start):
                mark = "-->" if html.startswith("<!--", start) else ">"
                end = html.find(mark, start + 2)
                at = end + len(mark) if end >= 0 else len(html)
            else:
                self.add("<")
                at = start + 1

    def end_block(self) -> None:
        for kind, parts in enumerate(self.texts):
            if parts:
                text = " ".join("".join(parts).split())
                if text:
                    self.blocks.append((kind, text))
                parts.clear()

    def kind_of(self, tag: str, attributes: str) -> tuple[int, bool]:
        """Where text inside a new element stands, and whether it is no text at all."""
        kind, silent = self.state
        if silent or tag in SILENT:
            return kind, True
        given = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        classes = [re.split(r"[-_]+", c) for c in f"{given.get('class', '')} {given.get('id', '')}".lower().split()]
        # 'has-sidebar' and 'content-sidebar' name what holds the content as well.
        names = {w for words in classes if words[0] not in ("has", "is", "no", "with") and "content" not in words for w in words}
        if tag in ("html", "body", "main") or (tag == "article" and kind != SITE):
            names &= {"comment", "comments"} if tag == "article" else set()
        outside = kind != MAIN and (tag == "header" or "header" in names or "masthead" in names)
        if kind == SITE or tag in ASIDE or outside or names & NAMES or given.get("role", "").lower() in ROLES or "hidden" in given:
            return SITE, False
        self.has_article |= tag == "article"
        return (MAIN if tag == "article" else kind), False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add(" ")
        if tag in BLOCKS:
            self.end_block()
            self.close_open({"p"})
            for tags in SIBLINGS:
                if tag in tags:
                    self.close_open(tags)
        if tag not in VOID:
            self.open.append((tag, *self.state))
            self.count[tag] = self.count.get(tag, 0) + 1
            self.state = self.kind_of(tag, attributes)

    def close_open(self, tags: set[str]) -> None:
        """End the innermost of these elements, unless another block stands around the place."""
        if any(self.count.get(t) for t in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in tags:
                    return self.leave(i)
                if self.open[i][0] in BLOCKS:
                    return None
        return None

    def leave(self, i: int) -> None:
        self.state = self.open[i][1:]
        for tag, *_ in self.open[i:]:
            self.count[tag] -= 1
        del self.open[i:]

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            if self.count.get(tag):
                self.leave(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))
        else:
            self.close_open({tag})

    def add(self, text: str) -> None:
        if text and not self.state[1]:
            self.texts[self.state[0]].append(unescape(text))


def repeated_runs(words: list[str], page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of joined pages in order of their first RUN words.

    Returns the starts of all runs that lie within one page, sorted so that equal
    runs are neighbours, and each one's rank; equal runs have equal ranks.
    """
    rank = pa.array(words, pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64)
    width = 1
    while width < RUN:
        after = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)])
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1]
        width *= 2
    inside = np.flatnonzero(page[: len(page) - RUN + 1] == page[RUN - 1 :]) if len(page) >= RUN else np.zeros(0, np.int64)
    order = inside[np.argsort(rank[inside], kind="stable")]
    return order, rank[order]


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """All rows of 'pages' with 'text' in place of the HTML: the blocks of the main text, joined by line feeds.

    A page with an article keeps the article without its menus,
    notices, adverts, forms and reader comments. Any other page keeps the blocks
    outside such parts, less those that consist of runs of RUN or more words which
    differing pages of its host hold too; if that leaves nothing, it is a copy and
    keeps them all. Character references are decoded, and white space within a
    block becomes one space.

    Null and empty pages have an empty text. Rows that repeat an address or a page
    are kept, and an empty table gives an empty result. An existing column 'text'
    is replaced. Pages of one host are dealt over tasks in blocks of bounded size,
    and runs are compared across blocks. One page is parsed in one piece.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    source = pages.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"), F.col(f"`{html}`").alias("html"))
    kept = [f for f in source.schema.fields if f.name not in ("url", "html")]
    declared = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in kept)

    def parse(batches):
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for step in steps(batch, "html"):
                text, unsure, starts, around = [], [], [], []
                for html in filled(step.column("html")).to_pylist():
                    page = Page(html)
                    blocks, article = page.blocks, page.has_article or not page.blocks
                    text.append("\n".join(t for kind, t in blocks if kind == MAIN) if article else None)
                    unsure.append(None if article else [t for kind, t in blocks if kind == REST])
                    outside = [(kind, t) for kind, t in blocks if kind != MAIN]
                    before = np.cumsum([0, *(len(t.split()) for _, t in outside)])
                    starts.append(None if article else [n for n, (kind, _) in zip(before.tolist(), outside) if kind == REST])
                    around.append(" ".join(t for _, t in outside))
                hosts = [re.sub(r"^(\w+:)?//([^/?#]*@)?|[:/?#].*$", "", u.strip().lower(), flags=re.S) for u in step.column("url").to_pylist()]
                columns = [pa.array(np.arange(row, row + len(text))), pa.array(hosts, pa.string()), pa.array(text, pa.string()), pa.array(unsure, pa.list_(pa.string())), pa.array(starts, pa.list_(pa.int32())), pa.array(around, pa.string())]
                row += len(text)
                yield pa.RecordBatch.from_arrays([*[step.column(f.name) for f in kept], *columns], names=[*[f.name for f in kept], "row", "host", "text", "unsure", "starts", "around"])

    parsed = materialize(source.mapInArrow(parse, f"{declared}row long, host string, text string, unsure array<string>, starts array<int>, around string"), "pages")
    names = [f.name for f in kept]

    # Only hosts with a page in doubt need their pages compared.
    hosts = parsed.groupBy("host").agg(F.ceil(F.sum(F.octet_length("around")) / SORTED_BYTES).alias("parts"), F.max(F.col("unsure").isNotNull()).alias("asks")).where("asks")
    dealt = parsed.join(hosts, "host").select("host", F.pmod(F.xxhash64("row"), F.greatest("parts", F.lit(1))).alias("part"), "row", F.xxhash64("around").alias("page"), "unsure", "around")

    def sort_suffixes(group: pa.Table) -> pa.Table:
        """Each distinct run with the least and greatest page that holds it, and its places in pages in doubt."""
        texts = [t.split() for t in group["around"].to_pylist()]
        size = np.array([len(t) for t in texts])
        place = np.repeat(np.arange(len(texts)), size)
        words = [w for t in texts for w in t]
        start, rank = repeated_runs(words, place)
        first = np.flatnonzero(np.diff(rank, prepend=-1))
        pages = group["page"].to_numpy()[place[start]]
        asks = group["unsure"].combine_chunks().is_valid().to_numpy(zero_copy_only=False)[place[start]]
        spots = np.concatenate([[0], np.cumsum(asks)])
        rows, at = group["row"].to_numpy()[place[start]], start - (np.cumsum(size) - size)[place[start]]
        edges = pa.array(np.append(spots[first], spots[-1]).astype(np.int32))
        return pa.table({
            "host": pa.array([group["host"][0].as_py()] * len(first), pa.string()), "run": pa.array([" ".join(words[i : i + RUN]) for i in start[first]], pa.string()),
            "least": np.minimum.reduceat(pages, first) if len(first) else pages, "greatest": np.maximum.reduceat(pages, first) if len(first) else pages,
            "rows": pa.ListArray.from_arrays(edges, pa.array(rows[asks])), "at": pa.ListArray.from_arrays(edges, pa.array(at[asks].astype(np.int32))),
        })

    # Dealt anew: the join above leaves all parts of a host in one task.
    runs = dealt.repartition("host", "part").groupBy("host", "part").applyInArrow(sort_suffixes, "host string, run string, least long, greatest long, rows array<long>, at array<int>")
    runs = materialize(runs.withColumn("run", F.xxhash64("run", F.lit(1))).withColumn("asks", F.size("rows") > 0), "runs")
    shared = runs.groupBy("host", "run").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest")).where("least <> greatest").select("host", "run")
    found = runs.where("asks").join(shared, ["host", "run"]).select(F.explode(F.arrays_zip("rows", "at")).alias("spot"))
    covered = found.groupBy(F.col("spot.rows").alias("row")).agg(F.collect_list("spot.at").alias("at"))

    def cut(batches):
        for batch in batches:
            texts = []
            for blocks, starts, around, at in zip(*(batch.column(c).to_pylist() for c in ("unsure", "starts", "around", "at"))):
                edge = np.zeros(len(around.split()) + 1, np.int64)
                np.add.at(edge, np.array(at or [], np.int64), 1)
                np.add.at(edge, np.array(at or [], np.int64) + RUN, -1)
                free = np.cumsum(edge) == 0
                own = [b for b, i in zip(blocks, starts) if free[i : i + len(b.split())].any()]
                texts.append("\n".join(own or blocks))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(texts, pa.string())], names=[*names, "text"])

    unsure = parsed.where("unsure IS NOT NULL").join(covered, "row", "left").select(*names, "unsure", "starts", "around", "at")
    resolved = unsure.mapInArrow(cut, f"{declared}text string")
    out = parsed.where("unsure IS NULL").select(*names, "text").union(resolved)
    return out.select(*[F.col(n).alias(c) for n, c in zip(names, others)], "text")
