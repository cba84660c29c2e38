"""HTML pages as trees of block elements, and made-up labelled pages to learn from."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from html import unescape

MARK = "data-main"
# A comment, or a tag with its values in quotes. What is left open ends with the page, so each match goes on where the last one ended.
_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("iframe math noscript object script select style svg template textarea title".split())
# Those of them that hold markup; what is in the others is plain text, whatever it looks like.
_MARKUP = frozenset("math object select svg template".split())
CLOSED_BY_BLOCK = frozenset({"p"})
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table".split())

TAGS = {t: k for k, t in enumerate("html body nav header footer aside form article main section div p h1 h2 h3 h4 ul ol li dl dt dd table tbody tr td th blockquote pre figure figcaption button address details".split())}
# Words in class, id and role that tell what a block is for.
HINTS = [frozenset(words.split()) for words in (
    "nav navbar navigation menu breadcrumb breadcrumbs tabs toolbar pagination pager",
    "ad ads adv advert adverts advertisement banner promo promoted sponsor sponsored",
    "sidebar side aside related recommended widget rail trending popular",
    "comment comments commentlist reply replies respond discussion disqus",
    "notice cookie cookies consent gdpr alert popup modal newsletter subscribe signup overlay",
    "footer foot bottom copyright legal contentinfo",
    "header masthead top logo branding",
    "share social login search form",
    "article content main post entry story text body",
)]
_N_TAGS, _N_HINTS = len(TAGS) + 1, len(HINTS)
N_FEATURES = _N_TAGS + _N_HINTS + 5 + 5 + 4 + 2 + 1


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the page's text with the block it stands in."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str, bool]] = field(default_factory=list)

    def features(self) -> list[list[int]]:
        """Numbers of the features that each block has: tag, hints, words of its own and below it, share of words in links, a title or an article in it."""
        n = len(self.parent)
        own, words, linked = [0] * n, [0] * n, [0] * n
        for block, text, link in self.texts:
            size = len(text.split())
            own[block] += size
            words[block] += size
            linked[block] += size * link
        title, body = [t == "h1" for t in self.tags], [t in ("article", "main") for t in self.tags]
        for k in range(n - 1, 0, -1):
            title[self.parent[k]] |= title[k]
            body[self.parent[k]] |= body[k]
            words[self.parent[k]] += words[k]
            linked[self.parent[k]] += linked[k]
        out = []
        for k in range(n):
            found = set(_WORD.findall(self.names[k].lower())) if self.names[k] else ()
            row = [TAGS.get(self.tags[k], _N_TAGS - 1)]
            row += [_N_TAGS + h for h, hint in enumerate(HINTS) if found and not hint.isdisjoint(found)]
            at = _N_TAGS + _N_HINTS
            level = lambda x: (x > 0) + (x > 4) + (x > 15) + (x > 60)
            row += [at + level(own[k]), at + 5 + level(words[k]), at + 10 + min(3, 4 * linked[k] // max(1, words[k])), N_FEATURES - 1]
            row += [at + 14] * title[k] + [at + 15] * body[k]
            out.append(row)
        return out


@cache
def _closing(name: str) -> re.Pattern:
    """The closing tag of an unseen element as group 1; in markup, comments and scripts are matched as a whole, without the group."""
    whole = r"<!--.*?(?:-->|\Z)|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)|" if name in _MARKUP else ""
    return re.compile(rf"{whole}(</{name}(?=[\s/>])[^>]*+(?:>|\Z))", re.S | re.I)


def _after(html: str, name: str, at: int) -> int:
    """Where the unseen element ends whose content begins at `at`: after its own closing tag, or with the page."""
    return next((m.end() for m in _closing(name).finditer(html, at) if m[1]), len(html))


class _Open:
    """The open blocks, innermost last, and where those of each name stand among them."""

    def __init__(self):
        self.blocks, self.places = [(0, "html")], defaultdict(list)

    def inner(self) -> int:
        return self.blocks[-1][0]

    def add(self, block: int, name: str) -> None:
        self.places[name].append(len(self.blocks))
        self.blocks.append((block, name))

    def close(self, place: int) -> None:
        """Close the block at `place` and all in it."""
        while len(self.blocks) > place:
            self.places[self.blocks.pop()[1]].pop()

    def last(self, names: Iterable[str]) -> int:
        """Place of the innermost open block with one of the names; 0 if there is none."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=0)

    def make_room(self, name: str) -> None:
        """Close the blocks that end where one with this name begins."""
        while name in SIBLINGS and (place := self.last(SIBLINGS[name])) > self.last(_SCOPES):
            self.close(place)
        if self.blocks[-1][1] in CLOSED_BY_BLOCK:
            self.close(len(self.blocks) - 1)


def parse(html: str) -> Page:
    """The page's blocks and text, in time that grows with the page's length, however broken it is.

    Unclosed and wrongly nested elements are closed as browsers do, a tag
    without end reaches to the end of the page, and unseen elements are skipped.
    """
    page, opened, links, at = Page(), _Open(), 0, 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            page.texts.append((opened.inner(), unescape(html[at: tag.start()]), links > 0))
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in UNSEEN:
            at = at if closes or tag[3].endswith("/") else _after(html, name, at)
        elif name == "a":
            links = 0 if closes else 1
        elif name in VOID:
            page.texts.append((opened.inner(), " ", False))
        elif name in INLINE:
            continue
        elif closes:
            if place := opened.last((name,)):
                opened.close(place)
            page.texts.append((opened.inner(), " ", False))
        elif name in ("html", "head"):
            continue
        else:
            opened.make_room(name)
            marks = _NAMES.findall(tag[3]) if tag[3] else ()
            page.parent.append(opened.inner())
            page.tags.append(name)
            page.names.append(" ".join("".join(m) for m in marks) + (" " + MARK + tag[3].split(MARK + '="')[1][0] if MARK in tag[3] else ""))
            opened.add(len(page.parent) - 1, name)
            page.texts.append((opened.inner(), " ", False))
    if at < len(html):
        page.texts.append((opened.inner(), unescape(html[at:]), links > 0))
    return page


def labelled_page(seed: int) -> str:
    """A made-up page whose blocks say with data-main whether they and what is in them are main text ("1") or not ("0").

    Layout, element names and hints vary from page to page, as they do between sites.
    """
    r = random.Random(seed)
    words = lambda a, b: " ".join("".join(r.choice("bdfgklmnprstv") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(r.randint(a, b)))
    some = lambda n, f: "".join(f() for _ in range(n))
    link = lambda: f'<a href="/{r.randint(0, 99)}">{words(1, 4)}</a>'
    links = lambda: f"<ul>{some(r.randint(3, 9), lambda: f'<li>{link()}</li>')}</ul>"
    text = lambda: f"<p>{words(1, 90)}.{link() if r.random() < .15 else ''}</p>"

    def box(tags: str, names: str, inside: str, mark: str = "0") -> str:
        tag, name = r.choice(tags.split()), r.choice(names.split()) if tags.startswith("div ") or r.random() < .6 else ""
        name = name or ("" if tag not in ("div", "section") else r.choice(names.split()))
        return f'<{tag}{f" {r.choice(("class", "id"))}=\"{name}\"" if name else ""} {MARK}="{mark}">{inside}</{tag}>'

    menu = lambda: box("nav nav div", "menu nav navbar breadcrumb", links() if r.random() < .6 else some(r.randint(1, 6), link))
    ad = lambda: box("div aside div", "ad ads advert sponsored banner promo", words(3, 30) if r.random() < .6 else text())
    notice = lambda: box("div section", "notice cookie-consent newsletter popup alert", f"<p>{words(5, 40)}</p><button>{words(1, 2)}</button>")
    side = lambda: box("aside div aside", "sidebar related widget trending", f"<h3>{words(1, 3)}</h3>" + (links() if r.random() < .6 else some(2, text)))
    form = lambda: box("form", "search login signup", f"<label>{words(1, 3)}</label><input name=q><button>{words(1, 1)}</button>" if r.random() < .6 else f"{words(1, 12)}<input>")
    button = lambda: f'<button {MARK}="0">{words(1, 3)}</button>'
    comments = lambda: box("section div ol", "comments commentlist discussion", (f"<h3>{words(1, 3)}</h3>" if r.random() < .6 else "") + (
        some(r.randint(1, 6), lambda: f"<div><p>{words(3, 60)}</p></div>") if r.random() < .6 else some(r.randint(1, 4), lambda: f"<p>{words(3, 60)}</p>")))
    head = lambda: box("header header div", "header masthead top", f"<p>{words(1, 6)}</p>" + (menu() if r.random() < .7 else ""))
    foot = lambda: box("footer footer div", "footer copyright legal", (f"&copy; {words(2, 25)}" if r.random() < .6 else f"<p>{words(2, 25)}</p>") + (links() if r.random() < .4 else ""))

    def body() -> str:
        kinds = [text] * 8 + [lambda: f"<h2>{words(1, 8)}</h2>", lambda: f"<ul>{some(3, lambda: f'<li>{words(1, 25)}</li>')}</ul>",
                              lambda: f"<blockquote>{text()}</blockquote>", lambda: f"<pre>{words(3, 30)}</pre>", lambda: f"<div>{text()}</div>",
                              lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", lambda: f"<section>{text()}{text()}</section>"]
        brief = [lambda: f"<p>{words(1, 4)}.</p>"]  # verse, lists of names, repeated lines
        inner = some(r.choice((20, 80)), brief[0]) if r.random() < .12 else some(r.randint(1, 10), lambda: r.choice(kinds + brief)())
        title = f"<h1>{words(2, 12)}</h1>"
        title = f"<header>{title}</header>" if r.random() < .25 else title
        extra = lambda: "".join(f() for f, p in ((ad, .15), (notice, .1), (form, .12), (side, .12), (menu, .12), (button, .1)) if r.random() < p)
        middle = extra()
        return (title + (extra() if r.random() < .3 else "") + inner + middle + (text() if middle else "")
                + (comments() if r.random() < .25 else "") + (foot() if r.random() < .2 else ""))

    if r.random() < .08:  # a plain page: nothing around the text
        return f'<html><body {MARK}="1">{body()}</body></html>' if r.random() < .5 else "".join(
            f'<p {MARK}="1">{words(3, 90)}.</p>' for _ in range(r.randint(1, 6)))
    main = box("article article article main div section", "content article post entry story main-text", body(), "1")
    before = "".join(f() for f, p in ((notice, .3), (head, .6), (menu, .6), (form, .2), (ad, .5), (side, .2)) if r.random() < p)
    after = "".join(f() for f, p in ((comments, .4), (side, .4), (ad, .3), (notice, .15), (foot, .85)) if r.random() < p)
    whole = before + main + after
    while r.random() < .45:
        whole = f"<div{r.choice(('', ' id=wrapper', ' class=page', ' class=container'))}>{whole}</div>"
    return f"<html><head><title>{words(1, 5)}</title></head><body>{whole}</body></html>"
