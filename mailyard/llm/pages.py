"""Extract the main text of web pages.

Method: tree-structured graphical model.  Every structural element of a page is a
variable: main text, page furniture, or a wrapper that holds both.  Potentials
link each element with its parent and with its own tag, class words and share of
link text.  Sum-product messages go up the tree and down again and give each
element's exact marginals; blocks whose element is main text are kept.

The potentials are counts over labelled pages (see :func:`labelled_pages`).
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.llm.arrow_text import text_slices

#: The states of an element.
WRAPPER, MAIN, FURNITURE = range(3)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag, elements whose text is never shown, and controls.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head noscript script style template title svg object iframe".split())
CONTROLS = frozenset("button datalist option select textarea".split())
#: Open elements that a new one of the same group ends.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}


class Page(HTMLParser):
    """Structural elements of a page in order, and its blocks of text.

    ``labelled`` pages, made for training, hold each element's state in ``data-label``.
    """

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.parent, self.words, self.label = [-1], [["<page>"]], [WRAPPER]
        self.text_chars, self.link_chars, self.own_text = [0], [0], [False]
        self.blocks: list[tuple[int, list[str]]] = [(0, [])]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden: list[str] = []
        self.open_in_control = 0
        self.links = 0
        self.feed(html)
        self.close()

    def _in_control(self) -> bool:
        return bool(self.hidden) and CONTROLS.issuperset(self.hidden)

    def _end_control(self) -> None:
        self.hidden.clear()
        self.open_in_control = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, whatever it holds."""
        return self.rawdata.find(">", i) + 1 or -1

    def _pop_to(self, position: int) -> None:
        del self.open[position:]
        self.blocks.append((self.open[-1][1], []))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.hidden.clear()
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.links += 1
        if self._in_control() and tag in BLOCKS:
            # Controls hold short text, at most in a div: anything else shows that the end tag is missing.
            self.open_in_control += 1
            if tag != "div":
                self._end_control()
        if tag in HIDDEN or tag in CONTROLS:
            self.hidden.append(tag)
        if tag not in BLOCKS or self.hidden:
            return
        tags = [t for t, _ in self.open]
        if "p" in tags:
            self._pop_to(tags.index("p"))
        elif tag in CLOSED_BY:
            ended = [i for i, t in enumerate(tags) if t in CLOSED_BY[tag]]
            outer = max((i for i, t in enumerate(tags) if t in ("ul", "ol", "dl", "table")), default=0)
            if ended and ended[-1] > outer:
                self._pop_to(ended[-1])
        self.links = self.links if tag not in ("nav", "article", "main", "footer") else 0
        if tag in VOID:
            return self.blocks.append((self.open[-1][1], []))
        given = dict(attrs)
        named = re.findall("[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
        self.parent.append(self.open[-1][1])
        self.words.append([f"<{tag}>", *sorted(set(named))])
        self.label.append(int(given["data-label"]) if self.labelled else WRAPPER)
        self.text_chars.append(0)
        self.link_chars.append(0)
        self.own_text.append(False)
        self.open.append((tag, len(self.parent) - 1))
        self.blocks.append((self.open[-1][1], []))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self._in_control() and tag in BLOCKS:
            self.open_in_control -= 1
            if self.open_in_control < 0:
                self._end_control()
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
            self.open_in_control = 0
        elif tag in BLOCKS and not self.hidden:
            position = max((i for i, (t, _) in enumerate(self.open) if t == tag), default=0)
            if position:
                self._pop_to(position)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            node, parts = self.blocks[-1]
            parts.append(data)
            self.text_chars[node] += len(data)
            self.link_chars[node] += len(data) * (self.links > 0)
            self.own_text[node] |= not data.isspace()

    def evidence(self) -> list[list[str]]:
        """Each element's tag and class words, and what its text is like: links, its share of the page's, in no inner element."""
        text, links = self.text_chars.copy(), self.link_chars.copy()
        for node in range(len(self.parent) - 1, 0, -1):
            text[self.parent[node]] += text[node]
            links[self.parent[node]] += links[node]
        found = zip(self.words, text, links, self.own_text, strict=True)
        much = (text[0] - links[0]) / 3
        return [
            w
            + (["mostly links" if 2 * k > t else "mostly text", "much text" if t - k > much else "little text"] if t else [])
            + ["own text" if own else "no own text"]
            for w, t, k, own in found
        ]


class TreeModel:
    """Log potentials of a parent's and child's states and of an element's evidence."""

    def __init__(self, pages: Iterable[str], smoothing: float = 0.05):
        pairs, seen, states = Counter(), Counter(), Counter()
        for html in pages:
            page = Page(html, labelled=True)
            for node, words in enumerate(page.evidence()):
                state = page.label[node]
                states[state] += 1
                seen.update((word, state) for word in words)
                if node:
                    pairs[page.label[page.parent[node]], state] += 1
        three = range(3)
        self.link = [
            [log((pairs[p, c] + smoothing) / (sum(pairs[p, x] for x in three) + 3 * smoothing)) for c in three] for p in three
        ]
        self.word = {
            word: [log((seen[word, s] + smoothing) / (states[s] + 2 * smoothing)) for s in three] for word in {w for w, _ in seen}
        }

    def marginals(self, page: Page) -> list[list[float]]:
        """State probabilities of every element: messages from the leaves up, then from the root down."""
        own = [[sum(x) for x in zip((0.0,) * 3, *(self.word[w] for w in words if w in self.word), strict=True)] for words in page.evidence()]
        own[0] = [0.0, -50.0, -50.0]
        up: list[list[float]] = [[0.0] * 3 for _ in own]
        belief = [row.copy() for row in own]
        for node in range(len(own) - 1, 0, -1):
            up[node] = [_log_sum(b + c for b, c in zip(belief[node], row, strict=True)) for row in self.link]
            above = belief[page.parent[node]]
            for s in range(3):
                above[s] += up[node][s]
        for node in range(1, len(own)):
            rest = [a - b for a, b in zip(belief[page.parent[node]], up[node], strict=True)]
            for s in range(3):
                belief[node][s] += _log_sum(rest[p] + self.link[p][s] for p in range(3))
            top = _log_sum(belief[node])
            belief[node] = [b - top for b in belief[node]]
        return [[exp(b - max(row)) / sum(exp(x - max(row)) for x in row) for b in row] for row in belief]

    def main_text(self, html: str) -> str:
        page = Page(html)
        likely = self.marginals(page)
        blocks = [(node, text) for node, parts in page.blocks if (text := " ".join("".join(parts).split()))]
        main = [text for node, text in blocks if likely[node][MAIN] >= 0.5]
        # A page that is bare text, without elements around it, is all main text.
        return "\n".join(main if len(page.parent) > 1 else [text for _, text in blocks])


def _log_sum(values: Iterable[float]) -> float:
    values = list(values)
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


_MAIN_NAMES = "article content post entry story text body main page-content post-body article-body entry-content".split()
_WRAPPER_NAMES = "page wrapper container layout site row column outer inner".split()
_FURNITURE = [
    ("nav", "menu nav navbar navigation breadcrumb pagination toc"),
    ("header", "header masthead site-header top banner logo"),
    ("footer", "footer site-footer copyright legal bottom"),
    ("aside", "sidebar widget related recommended aside popular"),
    ("div", "ad ads advert advertisement sponsored promo banner"),
    ("div", "notice cookie consent alert popup modal warning"),
    ("form", "form search login newsletter subscribe signup contact"),
    ("section", "comments comment comment-list respond discussion replies reply thread disqus feedback"),
    ("div", "share social buttons tags meta sidebar menu comments footer header related"),
]


def labelled_pages(count: int = 800, seed: int = 7, tables: float = 0.25) -> list[str]:
    """Pages made up for training: ``data-label`` holds each element's state, the words mean nothing.

    A share ``tables`` of them is laid out with tables: article and furniture stand in cells.
    """
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(low, high)))

    def element(tag: str, state: int, inside: str, names: list[str] = ()) -> str:
        name = f' class="{rng.choice(names)}"' if names and rng.random() < 0.8 else ""
        return f'<{tag}{name} data-label="{state}">{inside}</{tag}>'

    def furniture() -> str:
        tag, names = rng.choice(_FURNITURE)
        names = names.split()
        links = [f"<a>{words(1, 3)}</a>" for _ in range(rng.randint(1, 7))]
        kind = rng.random()
        if kind < 0.2:
            inside = element("ul", FURNITURE, "".join(element("li", FURNITURE, x) for x in links))
        elif kind < 0.8:
            inside = "".join(element(rng.choice(["p", "p", "div", "h3", "h1"]), FURNITURE, words(1, 40)) for _ in range(rng.randint(1, 4)))
        else:
            inside = words(2, 25)
        return element(tag if rng.random() < 0.7 else "div", FURNITURE, inside, names if tag == "div" or rng.random() < 0.6 else [])

    def table(state: int, rows: list[list[str]]) -> str:
        inside = "".join(element("tr", state, "".join(cells)) for cells in rows)
        return element("table", state, element("tbody", state, inside) if rng.random() < 0.5 else inside)

    def odd_names() -> list[str]:
        """Article headings may be named like furniture."""
        return [" ".join(rng.choice(_FURNITURE)[1].split()[:2])] if rng.random() < 0.3 else []

    def main(tags: tuple[str, ...] = ("article", "article", "main", "div", "div", "section")) -> str:
        parts = [element("h1", MAIN, words(2, 10), odd_names())] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.7:
                linked = rng.random() < 0.15
                parts.append(element("p", MAIN, f"{words(1, 3)} <a>{words(2, 9)}</a>" if linked else words(1, 90)))
            elif kind < 0.78:
                parts.append(element(rng.choice(["h2", "h3", "blockquote", "pre"]), MAIN, words(1, 20), odd_names()))
            elif kind < 0.87:
                link = "<a>{}</a>" if rng.random() < 0.3 else "{}"
                items = [element("li", MAIN, link.format(words(1, 15))) for _ in range(rng.randint(2, 6))]
                parts.append(element(rng.choice(["ul", "ol"]), MAIN, "".join(items)))
            elif kind < 0.89:
                parts.append(element("div", MAIN, element("p", MAIN, words(5, 60))))
            elif kind < 0.9:
                wide = rng.randint(2, 4)
                parts.append(table(MAIN, [[element("td", MAIN, words(1, 6)) for _ in range(wide)] for _ in range(rng.randint(2, 5))]))
            else:
                parts.append(furniture())
        tag = rng.choice(tags)
        return element(tag, MAIN, "".join(parts), _MAIN_NAMES if tag != "article" or rng.random() < 0.3 else [])

    def cell() -> str:
        links = "<br>".join(f"<a>{words(1, 3)}</a>" for _ in range(rng.randint(2, 9)))
        return element("td", FURNITURE, rng.choice([links, words(1, 15), furniture(), furniture()]))

    def table_layout() -> str:
        kind = rng.random()
        if kind < 0.3:
            article = element("td", MAIN, "<br><br>".join(words(10, 90) for _ in range(rng.randint(1, 9))))
        else:
            article = main(("td",)) if kind < 0.7 else element("td", WRAPPER, main())
        if rng.random() < 0.2:
            article = element("td", WRAPPER, table(WRAPPER, [[article]]))
        middle = [cell() for _ in range(rng.randint(0, 1))] + [article] + [cell() for _ in range(rng.randint(0, 1))]
        above, below = ([[cell()] for _ in range(rng.randint(0, most))] for most in (2, 1))
        laid_out = table(WRAPPER, [*above, middle, *below])
        return element("center", WRAPPER, laid_out) if rng.random() < 0.3 else laid_out

    def stray() -> str:
        return words(1, 4) if rng.random() < 0.1 else ""

    pages = []
    for _ in range(count):
        if rng.random() < tables:
            pages.append(element("body", WRAPPER, stray() + table_layout()))
            continue
        inside = [furniture() for _ in range(rng.randint(0, 3))] + [main()] + [furniture() for _ in range(rng.randint(0, 3))]
        if rng.random() < 0.5:
            cut = rng.randint(0, len(inside) - 1)
            inside[cut:] = [element("div", WRAPPER, stray() + "".join(inside[cut:]), _WRAPPER_NAMES)]
        pages.append(element("body", WRAPPER, stray() + "".join(inside)))
    return pages


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", model: TreeModel | None = None
) -> DataFrame:
    """``(id_col, url_col, text)``, one row per page in no set order.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order.  ``text`` is empty
    for a null or empty page and for one without main text.  Repeated rows
    repeat; other columns are ignored; an empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or TreeModel(labelled_pages()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_html"):
            texts = [shared.value.main_text(html or "") for html in batch["_html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["_url"], pa.array(texts, pa.string())], names=[id_col, url_col, "text"]
            )

    rows = pages.select(
        F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"), F.col(html_col).cast("string").alias("_html")
    )
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['_id'].dataType.simpleString()}, `{url_col}` string, text string")
