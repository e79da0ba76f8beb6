"""Main text of web pages by wrapper induction.

The pages of a host share a template: menus, notices and other texts that most of them have in
the same place. Simple tree matching aligns some pages of the host to lay the template out, then
every page with the template, to count how many pages have each of its texts. All that differs
fills slots. A page's main text is what fills its slots, within the article where the page marks
one, without parts that their tags or classes mark as menus, adverts, comments and the like.

Every page is counted, so a few odd pages change nothing, and neither does an element that only
some pages have before the others.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from yearlens.llm.scratch import Scratch, broadcast_when_small
from yearlens.llm.words import text_slices

#: Elements that are never article text, that hold no elements, and that stay in a line.
SKIPPED = frozenset("nav footer aside form script style noscript template iframe svg select textarea button head object".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var tt del ins label".split())
#: Whole names in class, id and role attributes that mark such parts.
MARKS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer header menu nav navbar navigation newsletter notice notices popup promo promoted recommended related replies
respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Those of parts that often hold articles of their own, such as readers' comments and links to other stories.
ASIDES = frozenset("""ad ads advert adverts advertisement comment comments disqus promo promoted recommended
related replies respond sponsor sponsored""".split())

# Start tags that end elements left open, as in HTML: which ones, and what shields those further out.
_ENDED = {tag: (frozenset(ended.split()), frozenset(shields.split())) for tags, ended, shields in (
    ("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
     header hgroup main menu nav ol p pre search section summary table ul""", "p", "table caption td th button object template"),
    ("li", "li p", "ul ol menu table caption td th button object template"),
    ("dt dd", "dt dd p", "dl table caption td th button object template"),
    ("option", "option", "select datalist optgroup"), ("optgroup", "option optgroup", "select"),
    ("td th", "td th caption", "tr table template"), ("tr", "tr caption colgroup", "table template"),
    ("thead tbody tfoot", "thead tbody tfoot tr caption colgroup", "table template")) for tag in tags.split()}

# Comments, raw elements with all they hold, tags, and an unfinished tag at the very end. Quotes
# in a tag hold a value only after an equals sign.
_PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>|<[!?][^>]*>|<[/a-zA-Z][^<>]*\Z",
                    re.DOTALL | re.IGNORECASE)
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

LEAST_PAGES, CONSTANT_SHARE = 5, 0.6
#: Pages of a host that lay its template out. One of 100,000 texts that 60 % of the pages have is in fewer than two of them.
EXAMPLES = 16
#: Template texts longer than this that are most of an article are a story with many copies, not notices.
NOTICE_CHARS = 500


class Node:
    """An element: tag, checksum of the tags that lead to it, how far it is skipped, and what it holds in order.

    ``skipped`` is 0 for text, 1 for parts that are text only where they are or hold an article,
    and 2 for parts whose articles count only on a page without any other text.
    """

    __slots__ = ("tag", "place", "skipped", "parts")

    def __init__(self, tag: str, place: int, skipped: int):
        self.tag, self.place, self.skipped, self.parts = tag, place, skipped, []

    def key(self) -> int:
        """Checksum of the element's place and its own text; 0 without text."""
        text = " ".join("".join(part for part in self.parts if isinstance(part, str)).split())
        return (self.place & 0x7FFFFFFF) << 32 | crc32(text.encode()) if text else 0


def parse_page(text: str) -> Node:
    """Build a page's tree. Unclosed elements end where HTML says, or with the one around them."""
    root = Node("", 0, 0)
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    for found in _PARTS.finditer(text):
        if found.start() > at:
            stack[-1].parts.append(entities.unescape(text[at:found.start()]))
        at = found.end()
        closing, tag, attributes = found.group(2), found.group(3), found.group(4)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
        elif tag in EMPTY:
            stack[-1].parts.append(" ")
        else:
            ended, shields = _ENDED.get(tag, ((), ()))
            if any(opened[other] for other in ended):
                last = len(stack)
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].tag in shields:
                        break
                    if stack[depth].tag in ended:
                        last = depth
                close(last)
            marks = set()
            if attributes and "=" in attributes:
                marks = {name for value in _MARKED.findall(attributes) for name in value.strip("\"'").lower().split()}
            page_head = tag == "header" and not any(node.tag in ("article", "main") for node in stack)
            skipped = int(tag in SKIPPED or page_head or (tag != "body" and bool(marks & MARKS)))
            if skipped and tag not in ("article", "main") and (tag in SKIPPED - {"form"} or marks & ASIDES):
                skipped = 2
            node = Node(tag, crc32(f"/{tag}".encode(), stack[-1].place), skipped)
            stack[-1].parts.append(node)
            stack.append(node)
            opened[tag] += 1
    if at < len(text):
        stack[-1].parts.append(entities.unescape(text[at:]))
    return root


def template_keys(root: Node) -> set[int]:
    """Keys of a page's texts, and 0 for elements without any."""
    keys, open_ = {0}, [root]
    while open_:
        node = open_.pop()
        keys.add(node.key())
        open_ += [part for part in node.parts if isinstance(part, Node) and part.skipped < 2]
    return keys


class Outline:
    """A tree of some texts of a page or template: elements by tag, and in them texts by key.

    ``size`` counts the texts, and equal trees have equal ``mark``s. A page's text knows its element.
    """

    __slots__ = ("label", "parts", "node", "size", "mark")

    def __init__(self, label: str | int, node: Node | None = None):
        self.label, self.parts, self.node = label, [], node

    def walk(self) -> list[Outline]:
        """All that the tree holds, in order."""
        out, open_ = [], [self]
        while open_:
            out.append(open_.pop())
            open_ += reversed(out[-1].parts)
        return out

    def texts(self) -> list[Outline]:
        return [part for part in self.walk() if isinstance(part.label, int)]

    def measured(self) -> Outline:
        for part in reversed(self.walk()):
            part.size = sum(inner.size for inner in part.parts) if part.parts else int(isinstance(part.label, int))
            part.mark = hash((part.label, *(inner.mark for inner in part.parts)))
        return self


def outline(root: Node, known: set[int] | frozenset[int]) -> Outline:
    """Outline of a page's texts with known keys and of the elements around them."""
    top = Outline("")
    made = {root: top}
    open_: list[tuple[Node, tuple]] = [(root, ())]
    while open_:
        node, above = open_.pop()
        here = (node, above)
        if (key := node.key()) in known:
            missing, at = [], here
            while at[0] not in made:
                missing.append(at[0])
                at = at[1]
            parent = made[at[0]]
            for inner in reversed(missing):
                made[inner] = Outline(inner.tag)
                parent.parts.append(made[inner])
                parent = made[inner]
            parent.parts.append(Outline(key, node))
        open_ += [(part, here) for part in reversed(node.parts) if isinstance(part, Node) and part.skipped < 2]
    return top.measured()


def _ends(left: list[Outline], right: list[Outline]) -> tuple[int, int]:
    """How many parts two lists share at their start, and after that at their end."""
    most, start, end = min(len(left), len(right)), 0, 0
    while start < most and left[start].mark == right[start].mark:
        start += 1
    while end < most - start and left[-1 - end].mark == right[-1 - end].mark:
        end += 1
    return start, end


def match_trees(left: Outline, right: Outline) -> dict[Outline, Outline]:
    """Simple tree matching: the parts of two trees that correspond, with the most texts in common.

    Parts correspond only with equal labels, in the same order and within parts that correspond.
    """
    best: dict[tuple[Outline, Outline], tuple[int, list[tuple[Outline, Outline]]]] = {}
    open_ = [(left, right)]
    while open_:
        pair = one, other = open_[-1]
        if pair in best:
            open_.pop()
        elif one.mark == other.mark:
            best[pair] = one.size, list(zip(one.parts, other.parts))
        else:
            # Equal parts at either end belong together in a best match.
            start, end = _ends(one.parts, other.parts)
            rows, columns = one.parts[start:len(one.parts) - end], other.parts[start:len(other.parts) - end]
            if missing := [(a, b) for a in rows for b in columns if a.label == b.label and (a, b) not in best]:
                open_ += missing
                continue
            sums = [[0] * (len(columns) + 1)]
            for a in rows:
                before, now = sums[-1], [0]
                for j, b in enumerate(columns):
                    both = before[j] + best[a, b][0] if a.label == b.label else 0
                    now.append(max(before[j + 1], now[j], both))
                sums.append(now)
            i, j, middle = len(rows), len(columns), []
            while sums[i][j]:
                if sums[i][j] == sums[i - 1][j]:
                    i -= 1
                elif sums[i][j] == sums[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    middle.append((rows[i], columns[j]))
            tail = len(one.parts) - end
            equal = list(zip(one.parts[:start], other.parts)), list(zip(one.parts[tail:], other.parts[len(other.parts) - end:]))
            best[pair] = (sums[-1][-1] + sum(a.size for ends in equal for a, _ in ends), equal[0] + middle[::-1] + equal[1])
    found, open_ = {}, [(left, right)]
    while open_:
        one, other = open_.pop()
        found[one] = other
        open_ += best[one, other][1] if (one, other) in best else zip(one.parts, other.parts)
    return found


def lay_out(pages: list[str]) -> Outline:
    """Template of some pages: all texts that more than one of them has, aligned page by page."""
    roots = [parse_page(page) for page in sorted(pages)]
    seen = Counter(key for root in roots for key in template_keys(root))
    known = {key for key, n in seen.items() if key and n > 1}
    template = Outline("").measured()
    for root in roots:
        found = match_trees(template, outline(root, known))
        for part, other in found.items():
            theirs = {found[inner]: inner for inner in part.parts if inner in found}
            parts, rest = [], iter(part.parts)
            for inner in other.parts:
                if inner in theirs:
                    parts += iter(lambda: next(rest), theirs[inner])
                parts.append(theirs.get(inner, inner))
            part.parts = parts + list(rest)
        template.measured()
    return template


def write_outline(template: Outline) -> str:
    """An outline as text: depth and label of each part, in order."""
    out, open_ = [], [(0, template)]
    while open_:
        depth, part = open_.pop()
        out.append(f"{depth} {part.label}")
        open_ += [(depth + 1, inner) for inner in reversed(part.parts)]
    return "\n".join(out)


def read_outline(text: str, kept: set[int] | None = None) -> Outline:
    """The outline that a text stands for, with all its texts or those at some positions among them."""
    path, n = [Outline("")], 0
    for line in text.split("\n")[1:]:
        depth, label = line.split(" ")
        del path[int(depth):]
        if label.isdigit():
            if kept is None or n in kept:
                path[-1].parts.append(Outline(int(label)))
            n += 1
        else:
            path.append(Outline(label))
            path[-2].parts.append(path[-1])
    return path[0].measured()


def _outermost(root: Node, tag: str, skipped: int) -> list[Node]:
    """Elements with a tag that are in no other of them, in order, within parts skipped up to a degree."""
    found, open_ = [], [root]
    while open_:
        node = open_.pop()
        if node.tag == tag:
            found.append(node)
        else:
            open_ += [part for part in reversed(node.parts) if isinstance(part, Node) and part.skipped <= skipped]
    return found


def main_text(root: Node, constant: set[Node] | frozenset[Node] = frozenset()) -> str:
    """Text that fills the slots of a page's articles, or of the whole page when it marks none.

    ``constant`` holds the elements whose own text belongs to the template.
    """
    for tag, skipped in (("article", 0), ("article", 1), ("main", 0), ("main", 1)):
        if marked := _outermost(root, tag, skipped):
            whole = _written(marked)
            slots = _written(marked, constant) if constant else whole
            copied = len(whole) - len(slots) > max(NOTICE_CHARS, len(whole) // 2)
            return whole if copied or not slots else slots
    return _written([root], constant) or _written(_outermost(root, "article", 2) or _outermost(root, "main", 2))


def _written(roots: list[Node], constant: set[Node] | frozenset[Node] = frozenset()) -> str:
    """Text of elements without their skipped parts and without the own text of constant ones."""
    out: list[str] = []
    left: list[Node | str] = [part for node in reversed(roots) for part in (" ", node)]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        template = part in constant
        gap = "" if part.tag in INLINE else " "
        out.append(gap)
        left.append(gap)
        left += [" " if template and isinstance(inner, str) else inner for inner in reversed(part.parts)
                 if isinstance(inner, str) or not inner.skipped]
    return " ".join("".join(out).split())


class Templates:
    """Templates of the hosts in a task, read once each."""

    def __init__(self):
        self.read: dict[str, tuple[Outline, dict[Outline, int], frozenset[int]]] = {}

    def matches(self, host: str, text: str, kept: list[int] | None, root: Node) -> dict[int, Node]:
        """The page's elements whose own text is the template's, by the text's position in the template."""
        if host not in self.read:
            template = read_outline(text, None if kept is None else set(kept))
            texts = template.texts()
            self.read[host] = template, {part: i for i, part in enumerate(texts)}, frozenset(part.label for part in texts)
        template, positions, known = self.read[host]
        return {positions[part]: other.node for part, other in match_trees(template, outline(root, known)).items() if part in positions}


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Templates of hosts from some of their pages."""
    for batch in batches:
        for host, pages in zip(batch.column("host").to_pylist(), batch.column("examples")):
            template = lay_out(pages.as_py())
            if template.size:
                yield pa.record_batch([pa.array([host]), pa.array([write_outline(template)])], names=["host", "template"])


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages of each host that have a template's text, by its position, and at -1 all its pages."""
    templates = Templates()
    for batch in batches:
        pages: Counter[tuple[str, int]] = Counter()
        for piece in text_slices(batch, "html"):
            for host, text, template in zip(*(piece.column(name).to_pylist() for name in ("host", "html", "template"))):
                pages[host, -1] += 1
                pages.update((host, position) for position in templates.matches(host, template, None, parse_page(text)))
        yield pa.record_batch([pa.array([host for host, _ in pages], pa.string()), pa.array([at for _, at in pages], pa.int32()),
                               pa.array(list(pages.values()), pa.int64())], names=["host", "position", "n"])


def host_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Template of every ``host``, and the positions of the texts in it that most pages have."""
    pages = pages.filter("html <> ''").select("host", "html", F.xxhash64("page_id", "html").alias("draw"))
    host = Window.partitionBy("host")
    drawn = scratch.save(pages.select("host", "draw").withColumn("place", F.row_number().over(host.orderBy("draw")))
                         .filter(F.col("place") <= EXAMPLES).withColumn("of", F.count("*").over(host))
                         .filter(F.col("of") >= LEAST_PAGES).select("host", "draw").distinct(), "drawn")
    examples = pages.join(broadcast_when_small(drawn), ["host", "draw"]).groupBy("host").agg(F.collect_list("html").alias("examples"))
    templates = scratch.save(examples.mapInArrow(_lay_out, "host string, template string"), "templates")
    counts = scratch.save(pages.join(broadcast_when_small(templates, 20_000), "host").select("host", "html", "template")
                          .mapInArrow(_count_texts, "host string, position int, n long")
                          .groupBy("host", "position").agg(F.sum("n").alias("n")), "counts")
    hosts = counts.filter("position < 0").select("host", F.col("n").alias("pages"))
    constant = (counts.filter("position >= 0").join(hosts, "host")
                .filter((F.col("n") >= CONSTANT_SHARE * F.col("pages")) & (F.col("n") >= LEAST_PAGES))
                .groupBy("host").agg(F.collect_list("position").alias("constant")))
    return scratch.save(templates.join(constant, "host"), "constants")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    White space is one space everywhere. A null or empty page, or one without an article or
    other text of its own, has an empty text. Pages without a host share one template.
    """
    scratch = Scratch(pages.sparkSession, "main-text")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            for piece in text_slices(batch, "html"):
                texts = []
                for host, page, template, constant in zip(*(piece.column(name).to_pylist() for name in ("host", "html", "template", "constant"))):
                    root = parse_page(page or "")
                    texts.append(main_text(root, set(templates.matches(host, template, constant, root).values()) if template else frozenset()))
                yield pa.record_batch([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()),
                                       pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.join(broadcast_when_small(host_templates(pages, scratch), 20_000), "host", "left")
            .select("page_id", "url", "html", "host", "template", "constant")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))
