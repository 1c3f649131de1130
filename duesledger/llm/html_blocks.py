"""The texts of a web page, each with the elements that it stands in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: A comment, a declaration, a tag with its attributes, or text.
PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|[^<]++|<""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
#: An element that starts ends an open one of the first set, unless one of the second lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "body": ({"head"}, set()),
}


class Run(NamedTuple):
    """Text between two tags: the path of its element, the block it belongs to
    and whether it is part of a link."""

    path: str
    block: int
    link: bool
    text: str


def label(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id, role and itemprop.
    Numbers, which often count pages, are left out."""
    if "=" not in attributes:
        return name
    words = [w for _, *values in ATTRIBUTE.findall(attributes) for w in "".join(values).lower().split()]
    return ".".join([name, *(re.sub(r"[\d/]+", "", w) for w in words)])


def read_page(page: str) -> tuple[list[str], list[Run]]:
    """The path of every element in page order, and the texts.

    Elements without end tag end where browsers end them. Broken markup never
    fails; what is no tag is text.
    """
    elements, runs = [], []
    open_: list[tuple[str, str]] = [("", "")]  # name and path
    block, at, links = 0, 0, 0

    def close(count: int) -> None:
        nonlocal links
        links -= sum(name == "a" for name, _ in open_[count:])
        del open_[count:]

    while at < len(page):
        piece = PIECE.match(page, at)
        at = piece.end()
        name = piece[2] or piece[5]
        if name is None:
            text = piece[0]
            if not text.startswith(("<!", "<?")):
                runs.append(Run(open_[-1][1], block, links > 0, html.unescape(text) if "&" in text else text))
            continue
        name, attributes = name.lower(), piece[3] or piece[6] or ""
        if name in BLOCK:
            block += 1
        if piece[1] or piece[4]:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == name:
                    close(i)
                    break
            continue
        if name == "br":
            runs.append(Run(open_[-1][1], block, links > 0, " "))
        if name in BLOCK:
            inner = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] in BLOCK), 0)
            if open_[inner][0] == "p":
                close(inner)
        if name in ENDS:
            ended, within = ENDS[name]
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in ended:
                    close(i)
                    break
                if open_[i][0] in within:
                    break
        path = f"{open_[-1][1]}/{label(name, attributes)}"
        elements.append(path)
        if name in VOID or attributes.endswith("/") and name not in BLOCK:
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>|\Z", re.IGNORECASE).search(page, at)
            if name in ("title", "textarea"):
                runs.append(Run(path, block, False, html.unescape(page[at : end.start()])))
            at = end.end()
            continue
        open_.append((name, path))
        links += name == "a"
    return elements, runs
