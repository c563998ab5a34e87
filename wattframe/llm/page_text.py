"""Extracts the main text of web pages with wrappers learned from pages of the same host.

Pages of a host come from one template. Their element trees are aligned by simple tree matching:
two nodes with the same tag match, and their children are matched in order so that as many
nodes as possible find a partner. Repeated siblings, such as paragraphs, count as one node. Nodes
whose text is the same on all pages belong to the template, the others are slots. The wrapper
keeps the slots of the article; its names for menus, adverts, comments and the like decide
where the template alone cannot, as on a host with a single page.

Pages are reduced to outlines of a few hundred bytes for learning, so a host of any size is
summed up by ordinary aggregates, and each page only meets the small wrapper of its host.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.storage import saved
from wattframe.sources.tables import table_path

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# An attribute, with its value in one of three forms.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
MAYBE_HIDDEN = re.compile(r"hidden|display", re.I)
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
SILENT = frozenset("script style head title template noscript textarea iframe object svg math select button canvas audio video".split())
# Of these, the ones whose content is not markup.
RAW = frozenset("script style title textarea iframe noscript".split())
# Elements that run within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# An opening tag that ends an open element of the second kind.
ENDS_OPEN = {
    **dict.fromkeys("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside footer header nav main form pre blockquote hr".split(), ("p",)),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
# Elements and names (of a class, id or role) for what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
AROUND_NAMES = frozenset(
    "nav navigation navbar menu footer sidebar aside ad ads advert adverts advertisement advertising banner promo promotion sponsor "
    "sponsored cookie cookies consent notice notices alert popup modal newsletter subscribe subscription comments comment disqus "
    "respond replies reply share sharing social breadcrumb breadcrumbs related recommended login signup search widget copyright "
    "pagination pager complementary contentinfo form".split()
)
# These surround an article only when they are not part of it.
ABOVE = frozenset("header masthead topbar toolbar".split())
ARTICLE = frozenset("article main".split())
# Names that say what a page has or lacks.
LAYOUT = re.compile(r"(?:no|has|with|without)[-_]")

Path = tuple[str, ...]


def blocks(page: str) -> list[tuple[Path, str, int]]:
    """(path, text, characters in links) of each text block, in page order.

    The path names the block elements around the text, each with its class, id and role.
    """
    found: list[tuple[Path, str, int]] = []
    stack: list[tuple[str, Path, bool]] = [("", (), False)]  # tag, path, silent
    run: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            found.append((stack[-1][1], text, min(linked, len(text))))
        run.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        while len(stack) > depth:
            if stack[-1][0] not in INLINE:
                flush()
            links -= stack[-1][0] == "a"
            stack.pop()

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1][2]:
            text = html.unescape(raw)
            run.append(text)
            linked += len(text) if links else 0

    while m := MARKUP.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        slash, tag, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            elif tag not in INLINE:
                flush()
            continue
        if ends := ENDS_OPEN.get(tag):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] not in INLINE:
                    break
        if tag in VOID:
            if tag == "br":
                run.append(" ")
            elif tag not in INLINE:
                flush()
            continue
        if rest.endswith("/") and tag in SILENT:
            continue
        _, path, silent = stack[-1]
        if tag not in INLINE:
            flush()
            names = sorted({n for v in NAMES.findall(rest) for n in "".join(v).lower().split()})
            path = (*path, " ".join([tag, *names]))
        stack.append((tag, path, silent or tag in SILENT or bool(rest and MAYBE_HIDDEN.search(rest) and is_hidden(rest))))
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(page, at)
            at = end.start() if end else len(page)
    add(page[at:])
    flush()
    return found


def _tree(paths) -> dict:
    """Nested dicts of path labels, in order of appearance."""
    root: dict = {}
    for path in paths:
        node = root
        for label in path:
            node = node.setdefault(label, {})
    return root


def match_trees(a: dict, b: dict) -> tuple[int, list[tuple[Path, Path]]]:
    """Simple tree matching of the children of two nodes: (matched nodes, their pairs of paths)."""
    left, right = list(a), list(b)
    best = [[(0, ())] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            choice = max(best[i][j + 1], best[i + 1][j], key=lambda c: c[0])
            if x.split()[0] == y.split()[0]:
                n, inner = match_trees(a[x], b[y])
                n += 2 + 2 * (x == y) + best[i][j][0]  # the same names count as another match
                if n > choice[0]:
                    choice = (n, (best[i][j][1], x, y, inner))
            best[i + 1][j + 1] = choice
    n, chain = best[-1][-1]
    pairs: list[tuple[Path, Path]] = []
    while chain:
        chain, x, y, inner = chain
        pairs += [((x,), (y,)), *(((x, *p), (y, *q)) for p, q in inner)]
    return n, pairs


def placed(path: Path, pairs: dict[Path, Path]) -> Path:
    """Where a path of a page lies in the template; what has no partner stays below the nearest node that has one."""
    for n in range(len(path), 0, -1):
        if partner := pairs.get(path[:n]):
            return (*partner, *path[n:])
    return path


def is_hidden(attributes: str) -> bool:
    """Whether an element's own attributes keep it from being shown."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and NOT_SHOWN.search(value):
            return True
    return False


def is_around(path: Path) -> bool:
    """Whether elements or names on the path say that this is no part of an article.

    The names of the page itself and names such as ``has-banner`` or ``no-sidebar`` describe a layout, not what an
    element holds, and a form that an article lies in is one around the whole page.
    """
    inside = False
    for i, label in enumerate(path):
        tag, *names = label.split()
        if tag in ("html", "body") or tag == "form" and any(below.split()[0] in ARTICLE for below in path[i + 1 :]):
            continue
        words = {w for n in names if not LAYOUT.match(n) for w in re.split(r"[^a-z]+", n)}
        if tag in AROUND or words & AROUND_NAMES or not inside and (tag in ABOVE or words & ABOVE):
            return True
        inside = inside or tag in ARTICLE or "main" in names
    return False


def article_paths(slots: list[tuple[Path, bool, int, int]]) -> tuple[set[Path], set[Path]]:
    """The paths that hold the article, from (path, same on all pages, characters, those in links).

    The first ones lie in an element for articles. The others hold it on pages that have none of these.
    """
    inside = [s for s in slots if not is_around(s[0])]
    marked = {s[0] for s in inside if any(label.split()[0] in ARTICLE for label in s[0])}
    rest = [s for s in inside if s[0] not in marked]
    varying = [s for s in rest if not s[1] and 2 * s[3] <= s[2]]
    return marked, {s[0] for s in varying or rest}


def _host():
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _outlines(pages: DataFrame) -> DataFrame:
    """For each page its host and, as JSON, (path, text hash, characters, those in links) of its nodes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page in batch.column(1):
                nodes: dict[Path, list] = {}
                for path, text, links in blocks(page.as_py() or ""):
                    node = nodes.setdefault(path, [xxhash.xxh3_64(), 0, 0])
                    node[0].update(text)
                    node[1] += len(text)
                    node[2] += links
                out.append(json.dumps([[p, h.hexdigest(), n, k] for p, (h, n, k) in nodes.items()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["host", "outline"])

    return pages.select(_host().alias("host"), "html").mapInArrow(read, "host string, outline string")


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """For each ``host`` the outline of its ``model`` page, and as ``slots`` what all its pages have at each path."""
    outlines = saved(_outlines(pages), "outlines")
    # The page with the first outline stands for the template; all others are aligned with it.
    models = saved(outlines.groupBy("host").agg(F.min("outline").alias("model")), "templates")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, outline, model in zip(*(c.to_pylist() for c in batch.columns)):
                nodes = {tuple(p): rest for p, *rest in json.loads(outline)}
                _, pairs = match_trees(_tree(nodes), _tree(tuple(n[0]) for n in json.loads(model)))
                partners = dict(pairs)
                for path, (digest, n, links) in nodes.items():
                    rows.append((host, json.dumps(placed(path, partners)), digest, n, links))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["host", "path", "digest", "chars", "links"]
    aligned = outlines.join(models, "host").mapInArrow(align, "host string, path string, digest string, chars long, links long")
    slots = aligned.groupBy("host", "path").agg(
        F.count("*").alias("pages"), (F.min("digest") == F.max("digest")).alias("same"), F.sum("chars").alias("chars"), F.sum("links").alias("links")
    )
    fixed = (F.col("same") & (F.col("pages") > 1)).alias("fixed")
    known = slots.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("path", fixed, "chars", "links")))).alias("slots"))
    return known.join(models, "host")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of every page.

    Blocks are joined by a line feed in page order, white space within a block becomes one space,
    character references are decoded. Nothing inside the article is cut but what its names mark as
    adverts, comments, forms and the like. A null or empty page, or one without an article, has
    an empty text. Pages without a host are taken as one site. Repeated rows give repeated results.
    """
    wrappers = saved(learn_wrappers(pages), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], tuple[dict, set, set]] = {}
        for batch in batches:
            texts = []
            for page, *wrapper in zip(*batch.columns[2:]):
                page, wrapper = page.as_py() or "", tuple(w.as_py() or "[]" for w in wrapper)
                if wrapper not in known:
                    if len(known) > 1000:
                        known.clear()
                    model, slots = map(json.loads, wrapper)
                    all_slots = [(tuple(json.loads(s["path"])), s["fixed"], s["chars"], s["links"]) for s in slots]
                    # The same tree as in learning, in page order, so that every path finds its slot again.
                    known[wrapper] = _tree(tuple(n[0]) for n in model), *article_paths(all_slots)
                template, marked, others = known[wrapper]
                found = blocks(page)
                partners = dict(match_trees(_tree(p for p, _, _ in found), template)[1])
                inside = [(placed(p, partners), t) for p, t, _ in found if not is_around(p)]
                texts.append("\n".join([t for p, t in inside if p in marked] or [t for p, t in inside if p in others]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    joined = pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host", "left")
    return joined.select("page_id", "url", "html", "model", "slots").mapInArrow(read, f"page_id {kind}, url string, text string")


def page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages"))).withColumn("n_chars", F.char_length("text").cast("long"))
