"""Main text of web pages by a tree-structured graphical model.

A page becomes a tree: its block elements and, as leaves, the runs of text
between them. Every node is either content or boilerplate. What a node looks
like (class and id words, length, share of linked text) is evidence for one or
the other, and parent-child potentials, one table per tag of the child, say how
likely a child is content given its parent. One pass of messages up the tree and one down give
the exact probability of content for every node, and the runs above one half
are the page's text.

Evidence and potentials are counted from labelled pages: HTML in which
``data-main="1"`` or ``"0"`` marks an element and all below it.
:func:`layout_examples` builds such pages from common layouts; others can be
added.

Formulas, drawings' labels and the choices of a form are text like any other;
scripts, styles and hidden markup are none.

Character references are decoded, white space inside a run becomes one space,
and runs are joined by line breaks. Defined results: a null or empty page, or
one without content, gives an empty text; broken markup is read as far as its
tags can be told apart; repeated rows each give a row.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    # Raw text runs to its closing tag or the page's end; hidden markup needs its closing tag.
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title(?![^>]*/>)|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<hidden>template|noscript)\b[^>]*>(?:[^<]++|<(?!/?(?P=hidden)\b))*+</(?P=hidden)\s*>"
    r"|<(?:annotation|desc|metadata)\b[^>]*>[^<]*"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr"
    # Choices, formulas and drawings stand within the text around them.
    " select optgroup option title template noscript"
    " math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup msubsup"
    " munder mover munderover mmultiscripts mprescripts none mtable mtr mtd maction semantics annotation annotation-xml"
    " svg g path circle ellipse line polygon polyline rect text tspan textpath defs use symbol image clippath mask pattern"
    " marker lineargradient radialgradient stop filter desc metadata foreignobject animate animatetransform animatemotion"
    " set switch view".split()
)
SPACED = frozenset("br option text mtr mtd".split())
# An opening tag ends an open element of these kinds that stands beside it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Log odds beyond which more evidence changes nothing.
SUREST = 30.0
ENCLOSING = frozenset("ul ol dl table tbody thead tfoot body html article section div nav aside footer header main form".split())


@dataclass
class Node:
    """A block element or, with ``text``, a run of text."""

    parent: int
    kind: str  # tag of an element, or "run"
    evidence: list[str]
    label: bool = False
    text: str | None = None


def _length_of(n: int) -> str:
    return f"length {min(int(math.log2(n + 1)), 9)}"


def parse(page: str) -> list[Node]:
    """Nodes of a page in page order; a parent always stands before its children."""
    nodes = [Node(-1, "root", [])]
    open_elements: list[tuple[str, int]] = [("", 0)]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = in_link = at = 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            parent = open_elements[-1][1]
            share = round(4 * min(1.0, linked / len(text)))
            stops = "sentence" if text[-1] in ".!?:;\"'" else "fragment"
            nodes.append(Node(parent, "run", [f"{_length_of(len(text))}, linked {share}", stops], nodes[parent].label, text))
        parts.clear()
        linked = 0

    def close(kinds: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        if not any(open_tags[kind] for kind in kinds):  # else pages of unclosed elements are searched again and again
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth][0] in kinds:
                open_tags.subtract(tag for tag, _ in open_elements[depth:])
                del open_elements[depth:]
                return
            if open_elements[depth][0] in within:
                return

    for token in _TOKEN.finditer(page):
        piece = page[at : token.start()]
        parts.append(piece)
        linked += len(piece) * (in_link > 0)
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if token["close"] else 1
            elif tag in SPACED:
                parts.append(" ")
            continue
        end_run()
        in_link = 0
        if token["close"]:
            close({tag})
            continue
        close({"p"} | ENDS.get(tag, set()), ENCLOSING)
        whole_page = tag in ("html", "body")  # the root stands for both, also where a page leaves them out
        parent = open_elements[-1][1]
        evidence, label = [], nodes[parent].label
        for name, *values in _NAMES.findall(token["attrs"]):
            value = "".join(values).lower()
            if name.lower() == "data-main":
                label = value == "1"
            else:
                evidence += [f"name {word}" for word in set(_WORD.findall(value))]
        if whole_page:
            nodes[0].label = label
        elif tag not in VOID:
            nodes.append(Node(parent, tag, evidence, label))
            open_elements.append((tag, len(nodes) - 1))
            open_tags[tag] += 1
    parts.append(page[at:])
    end_run()
    return nodes


@dataclass
class TreeModel:
    """Counted evidence, and parent-child potentials by the child's tag.

    A potential is (no to no, no to yes, yes to no, yes to yes).
    """

    likelihood: dict[str, tuple[float, float]] = field(default_factory=dict)
    potential: dict[str, tuple[float, float, float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: Iterable[str], smoothing: float = 0.02) -> TreeModel:
        """Count evidence and transitions over labelled pages."""
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        moves: dict[str, list[float]] = {}
        sizes = [0, 0]
        for page in pages:
            nodes = parse(page)
            moves.setdefault(nodes[0].kind, [smoothing] * 4)[nodes[0].label] += 1
            for node in nodes[1:]:
                seen[node.label].update(node.evidence)
                sizes[node.label] += 1
                of_kind = moves.setdefault(node.kind, [smoothing / 10] * 4)
                of_kind[2 * nodes[node.parent].label + node.label] += 1
        likelihood = {
            name: tuple((seen[label][name] + smoothing) / (sizes[label] + 2 * smoothing) for label in (0, 1))
            for name in set(seen[0]) | set(seen[1])
        }
        return cls(likelihood, {
            kind: (a / (a + b), b / (a + b), c / (c + d), d / (c + d)) for kind, (a, b, c, d) in moves.items()
        })

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of content for every node, by messages up and then down the tree."""
        unknown = self.potential.get("div", (0.5, 0.5, 0.5, 0.5))
        moves = [self.potential.get(node.kind, unknown) for node in nodes]
        belief, message = [], []
        for node in nodes:
            known = [self.likelihood[name] for name in node.evidence if name in self.likelihood]
            odds = sum(math.log(b / a) for a, b in known)  # logarithms: products of many factors would vanish
            yes = 1 / (1 + math.exp(-max(-SUREST, min(SUREST, odds))))
            belief.append([1 - yes, yes])
            message.append((1.0, 1.0))
        belief[0] = list(moves[0][:2])
        for at in range(len(nodes) - 1, 0, -1):
            no, yes = belief[at]
            stay, enter, leave, keep = moves[at]
            up = (stay * no + enter * yes, leave * no + keep * yes)
            message[at] = up
            above = belief[nodes[at].parent]
            no, yes = above[0] * up[0], above[1] * up[1]
            above[0], above[1] = no / (no + yes), yes / (no + yes)
        result = [belief[0][1]] * len(nodes)
        for at in range(1, len(nodes)):
            above = result[nodes[at].parent]
            no, yes = (1 - above) / message[at][0], above / message[at][1]  # without what came from here
            own = belief[at]
            stay, enter, leave, keep = moves[at]
            no, yes = own[0] * (no * stay + yes * leave), own[1] * (no * enter + yes * keep)
            result[at] = yes / (no + yes)
        return result

    def extract(self, page: str | None) -> str:
        """The page's main text, one line per block."""
        nodes = parse(page or "")
        chances = self.marginals(nodes)
        return "\n".join(n.text for n, chance in zip(nodes, chances, strict=True) if n.text and chance > 0.5)


# Names that pages commonly give to their parts.
CONTENT_NAMES = "article content main post entry story text body page".split()
BOILERPLATE_NAMES = (
    "nav menu breadcrumb sidebar widget cookie notice consent banner ad ads advert advertisement sponsor sponsored promo"
    " comments comment reply login signup subscribe newsletter share social related recommended footer header masthead"
    " search copyright pagination tags popup modal toolbar"
).split()


def layout_examples(pages: int = 600, seed: int = 11) -> Iterator[str]:
    """Labelled pages in common layouts, with made-up filler text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
    sentence = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))) + rng.choice([".", ".", ".", "!", ""])
    links = lambda: "<ul>" + "".join(f'<li><a href="/x">{word()}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"

    def boilerplate() -> str:
        inside = rng.choice([
            links, links, lambda: sentence(3, 25), lambda: f"<p>{sentence(5, 40)}</p>",
            lambda: f"<h3>{word()}</h3><p>{sentence(3, 30)}</p><p>{sentence(3, 30)}</p>",
        ])()
        if rng.random() < 0.5:
            tag = rng.choice("nav header footer aside form".split())
            return f'<{tag} data-main="0">{inside}</{tag}>'
        tag, name = rng.choice("div div section ul".split()), rng.choice(BOILERPLATE_NAMES)
        return f'<{tag} data-main="0" {rng.choice(["class", "id"])}="{name}">{inside}</{tag}>'

    some = lambda low, high, block: "".join(block() for _ in range(rng.randint(low, high)))
    phrase = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))
    item = lambda: phrase(1, 4) if rng.random() < 0.5 else sentence(4, 25)
    cell = lambda: f"<td>{phrase(1, 4)}</td>"
    heading = lambda: f"<h{(level := rng.randint(2, 6))}>{phrase(1, 6)}</h{level}>"
    paragraph = lambda: f"<p>{sentence(1, 90)}</p>"
    code = lambda: "\n".join(f"{word()}({word()})" for _ in range(rng.randint(1, 6)))

    def list_block() -> str:
        tag = rng.choice(["ul", "ol"])
        return f"<{tag}>" + some(1, 8, lambda: f"<li>{rng.choice([item, item, paragraph])()}</li>") + f"</{tag}>"

    def table_block() -> str:
        head = f"<thead><tr><th>{word()}</th><th>{word()}</th></tr></thead>" * (rng.random() < 0.5)
        return f"<table>{head}<tbody>" + some(1, 5, lambda: f"<tr>{cell()}{cell()}</tr>") + "</tbody></table>"

    # What stands in articles beside paragraphs.
    others = [
        heading, heading, list_block, list_block, table_block,
        lambda: f"<blockquote>{rng.choice([paragraph(), sentence(5, 30)])}</blockquote>",
        lambda: f"<pre>{code()}</pre>" if rng.random() < 0.5 else f"<pre><code>{code()}</code></pre>",
        lambda: f"<figure><img src='/i'><figcaption>{sentence(1, 15)}</figcaption></figure>",
        lambda: "<dl>" + some(1, 5, lambda: f"<dt>{sentence(1, 2)}</dt><dd>{item()}</dd>") + "</dl>",
        lambda: f"<details><summary>{sentence(1, 6)}</summary>{some(1, 2, paragraph)}</details>",
        lambda: f"<address>{sentence(1, 8)}</address>",
    ]

    def wrapped(blocks: str) -> str:
        tag = rng.choice(["div", "div", "div", "section"])
        name = rng.choice(["", "", f' class="{rng.choice(CONTENT_NAMES)}"', f' class="{word()}"'])
        return f"<{tag}{name}>{blocks}</{tag}>"

    def block() -> str:
        kind = rng.random()
        if kind < 0.1:
            return wrapped(sentence(1, 60))
        if kind < 0.25:
            return wrapped(some(1, 3, block))
        return rng.choice(others)() if kind < 0.5 else paragraph()

    def content() -> str:
        blocks = [f"<h1>{sentence(2, 12)}</h1>"] * (rng.random() < 0.8)
        blocks += [boilerplate() if rng.random() < 0.06 else block() for _ in range(rng.randint(1, 9))]
        tag = rng.choice("article article main div div section".split())
        name = f' class="{rng.choice(CONTENT_NAMES)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
        return f'<{tag} data-main="1"{name}>{"".join(blocks)}</{tag}>'

    for _ in range(pages):
        before = "".join(boilerplate() for _ in range(rng.randint(0, 3)))
        after = "".join(boilerplate() for _ in range(rng.randint(0, 3)))
        middle = content()
        kind = rng.random()
        if kind < 0.3:
            middle = f'<div class="wrapper">{middle}{boilerplate()}</div>'
        bare = kind > 0.85  # the text stands in the page itself
        if bare:
            middle = "".join(f"<p>{sentence(5, 90)}</p>" for _ in range(rng.randint(1, 6)))
        yield (
            f'<html data-main="{int(bare)}"><head><title>{word()}</title></head>'
            f"<body>{before}{middle}{after}</body></html>"
        )


def extract_main_text(pages: DataFrame, model: TreeModel, *keep: str, html_column: str = "html") -> DataFrame:
    """The columns ``keep``, and ``text`` and ``n_chars`` (its code points) of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.extract(page.as_py()) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*keep, "text", "n_chars"],
            )

    kinds = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return pages.select(html_column, *keep).mapInArrow(run, kinds + "text string, n_chars long")
