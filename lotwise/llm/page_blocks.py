"""Web pages as sequences of text blocks, and made-up layouts to learn from."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random
from typing import NamedTuple

# Comments and elements whose content is never text; tags; other markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[a-z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a start tag of the same name closes.
REPEATED = frozenset("li td th tr dt dd option".split())


class Block(NamedTuple):
    text: str
    path: frozenset[str]  # names, classes and ids of the elements around it
    linked: float  # share of its characters inside links


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order: character references decoded, white
    space turned into single spaces, markup left out."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    in_link = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, stack[-1][1], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(n: int) -> None:
        for name, _ in stack[n:]:
            is_open[name] -= 1
        del stack[n:]

    page = page or ""
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            # Decoded piece by piece: markup ends a character reference.
            parts.append(html.unescape(page[at : tag.start()]))
            linked += in_link and tag.start() - at
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not tag[2]
        elif name and name not in INLINE:
            end_block()
            if tag[2]:
                if is_open[name]:
                    close(max(i for i, (n, _) in enumerate(stack) if n == name))
            elif name not in VOID:
                if stack[-1][0] == "p" or stack[-1][0] == name and name in REPEATED:
                    close(len(stack) - 1)
                named = " ".join(x for m in NAMES.findall(tag[4]) for x in m).lower()
                stack.append((name, stack[-1][1].union([f"<{name}>"], NAME_WORD.findall(named))))
                is_open[name] += 1
    parts.append(html.unescape(page[at:]))
    end_block()
    return found


# Where the main text stands, and where other text does: elements from the
# outside in, with classes after dots and ids after hashes.
MAIN = (
    "article|main|main article|div.content|div#content|div.post|div.article-body|section.story|article.post|"
    "div.entry-content|div#main|div.text|div.page section|article section|article div.body|div.container|"
).split("|")
MAIN_LEAVES = "p|p|p|p|p|h2|h3|blockquote|ul li|ol li|pre|div|table tr td|figure figcaption|dl dd".split("|")
OTHER = (
    "nav ul li|nav|ul.menu li|div.navigation|div#nav ul li|header|header.site-header div|div#header p|div.topbar|"
    "footer|footer p|div#footer|div.footer p|div.copyright|aside|aside p|aside.sidebar ul li|div.sidebar p|div#sidebar div|"
    "div.widget p|div.cookie-notice p|div#cookie-banner|div.consent|div.notice|div.notice p|div.alert|div.popup p|div.modal div|"
    "div.ad|div.ad p|div.ads|div.advert p|div.advertisement|div.sponsored p|div.promo|div.banner|"
    "form|form label|form p|form button|form select option|div.search|div.login p|div.newsletter p|div.subscribe|"
    "section.comments p|section#comments h2|div#comments div.comment p|ol.comment-list li.comment p|div.comments|ul.comments li|"
    "div.comment|div.replies p|div.related ul li|div.recommended p|div.share|div.social ul li|div.breadcrumbs|div.tags|div.pagination"
).split("|")
# Share of the made-up pages whose classes and ids are codes that tell nothing,
# as style compilers write them.
CODED = 0.3
AFTER_ONLY = ("footer", "copyright", "comment", "replies", "related")


def _element(path: str, inner: str) -> str:
    for step in reversed(path.split()):
        name, *marks = re.split(r"(?=[.#])", step)
        marks = "".join(f' {"class" if m[0] == "." else "id"}="{m[1:]}"' for m in marks)
        inner = f"<{name}{marks}>{inner}</{name}>"
    return inner


def with_coded_names(page: str, random: Random) -> str:
    """The page with every class and id replaced by a random code."""
    codes: dict[str, str] = {}

    def coded(name: re.Match) -> str:
        code = "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(1, 6)))
        return f'{name[1]}="{codes.setdefault(name[2], code)}"'

    return re.sub(r'\b(class|id)="([^"]*)"', coded, page)


def made_up_page(texts: list[str], random: Random) -> tuple[str, list[int]]:
    """A page in a random layout, and for each of its blocks whether it
    belongs to the main text."""
    labels: list[int] = []

    def text(label: int) -> str:
        labels.append(label)
        words = html.escape(random.choice(texts)).split()
        if random.random() < (0.2 if label else 0.6):
            words = words[: random.randint(1, 8)]
        body = " ".join(words) or "-"
        return f'<a href="/">{body}</a>' if random.random() < (0.03 if label else 0.5) else body

    def other(place: str) -> str:
        fits = [o for o in OTHER if place == "after" or not any(x in o for x in AFTER_ONLY)]
        *outer, leaf = random.choice(fits).split()
        items = "".join(_element(leaf, text(0)) for _ in range(random.randint(1, 5)))
        return _element(" ".join(outer), items)

    before = "".join(other("before") for _ in range(random.randint(0, 4)))
    parts = [_element("h1", text(1))] if random.random() < 0.8 else []
    for _ in range(random.choice([1, 3, 6, 12, 25])):
        parts.append(_element(random.choice(MAIN_LEAVES) if random.random() < 0.5 else "p", text(1)))
        if random.random() < 0.06:
            parts.append(other("before"))
    if random.random() < 0.2:
        parts.append(other("after"))
    main = _element(random.choice(MAIN), "".join(parts))
    after = "".join(other("after") for _ in range(random.randint(0, 4)))
    page = f"<html><body>{before}{main}{after}</body></html>"
    return with_coded_names(page, random) if random.random() < CODED else page, labels
