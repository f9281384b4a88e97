"""Synthetic labelled pages in common web layouts, used to bootstrap the extraction weights.

The text is placeholder content. The training signal is the markup: which tags and classes wrap articles and which wrap
boilerplate, including cases where either has an uninformative or misleading name.
"""

from __future__ import annotations

import random
from itertools import count

# Maps each boilerplate type to its typical tag names and the keywords found in its classes, ids and roles.
BOILERPLATE = {
    "menu": (
        "nav nav menu",
        "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pagination topnav",
    ),
    "masthead": ("header", "banner branding hdr header logo masthead toolbar topbar"),
    "imprint": ("footer", "colophon contentinfo copyright foot footer ftr legal"),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar trending widget",
    ),
    "notice": (
        "dialog aside",
        "alert consent cookie cookies dialog gdpr modal notice notices overlay popup",
    ),
    "advert": (
        "aside",
        "ad ad ads adsbygoogle adv advert advertisement advertising banner promo sponsor sponsored",
    ),
    "hidden": ("dialog", "hidden"),
    "form": ("form", "login newsletter respond search signup subscribe"),
    "sharing": ("aside nav footer", "share sharing social tags"),
    "comments": (
        "aside",
        "comment commentlist comments comments discussion disqus replies reply responses",
    ),
}
ARTICLE_CLASS_NAMES = "article blog content entry main post story text"
PROSE_CLASS_NAMES = (
    "byline caption chapter highlight intro lead note paragraph quote section summary"
)
# Prefixes and suffixes for the class names above, and heading words used to build section ids.
CLASS_PREFIXES = "article bottom entry js main page post reader site top user"
CLASS_SUFFIXES = "area bar block body box container content inner list section slot text wrap wrapper"
TOPICS = "discussion history legal market method related results side social"
PASSAGE_TYPES = "short broken heading list links linked table pre quote figure section box inset inset inset"


class _PageGenerator:
    """Generates one page. The builder methods return HTML, and ``lines`` collects the article's blocks in order."""

    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)
        self.lines = []
        self.serial = count()
        self.style = self.pick("semantic semantic classes classes mixed mixed bare")
        self.paragraph = self.rng.choice(
            ["<p>{}</p>"] * 9 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        )
        self.length = self.rng.choice([4, 30, 60, 60, 120])

    def pick(self, options: str) -> str:
        return self.rng.choice(options.split())

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.rng.randint(min_count, max_count))

    def words(self, max_words: int, kept: bool = False) -> str:
        text = f"w{next(self.serial)}" + " word" * self.rng.randrange(max_words)
        if kept:
            self.lines.append(text)
        return text

    def labelled(self, class_names: str) -> str:
        class_parts = (
            [self.pick(CLASS_PREFIXES)] * self.chance(0.2)
            + [self.pick(class_names)]
            + [self.pick(CLASS_SUFFIXES)] * self.chance(0.3)
        )
        return f' class="{"-".join(class_parts)}"'

    def unnamed(self, content: str) -> str:
        class_attr = self.rng.choice(
            [
                "",
                "",
                self.labelled(CLASS_SUFFIXES),
                f" class={''.join(self.rng.choices('qxzjk', k=5))}",
            ]
        )
        return f"<div{class_attr}>{content}</div>"

    def links(self, kept: bool = False) -> str:
        if not kept and self.chance(0.3):
            return self.rng.choice([" ", " | "]).join(
                f"<a href=/>{self.words(2)}</a>" for _ in self.times(2, 6)
            )
        return (
            "<ul>"
            + "".join(
                f"<li><a href=/>{self.words(4, kept)}</a>" for _ in self.times(1, 6)
            )
            + "</ul>"
        )

    def filler(self) -> str:
        if self.chance(0.5):
            return self.words(45)
        heading = f"<h3>{self.words(3)}</h3>" * self.chance(0.3)
        return heading + "".join(f"<p>{self.words(70)}</p>" for _ in self.times(1, 2))

    def comments(self) -> str:
        tag = self.pick("div div article li p")
        class_attr = self.labelled("comment") * (
            self.style != "bare" and self.chance(0.6)
        )
        bodies = (
            self.words(90) if tag == "p" else self.filler() for _ in self.times(1, 6)
        )
        heading = f"<h2>{self.words(2)}</h2>" * self.chance(0.4)
        return heading + "".join(
            f"<{tag}{class_attr}>{body}</{tag}>" for body in bodies
        )

    def furniture(self, kinds: str, is_inset: bool = False) -> str:
        """Generate boilerplate. Inside an article it must be marked up; elsewhere position and links may be the only cues."""
        kind = self.pick(kinds)
        if kind == "comments" and self.style != "bare" and self.chance(0.3):
            tag = self.pick("article article div")
            class_attr = self.labelled("comment")
            comment = f"<{tag}{class_attr * (tag == 'div' or not is_inset)}>{self.filler()}</{tag}>"
            return f"<section>{comment}</section>" if self.chance(0.5) else comment
        content = self.comments() if kind == "comments" else self.filler()
        if (
            kind == "menu"
            or kind in ("imprint", "sharing", "sidebar")
            and self.chance(0.4)
        ):
            content = f"<h3>{self.words(3)}</h3>" * self.chance(0.25) + self.links()
        elif kind == "masthead":
            title = "<{0}>{1}</{0}>".format(self.pick("h1 div b"), self.words(4))
            content = title + self.rng.choice(["", content, self.links()])
        elif kind == "imprint" and self.chance(0.7):
            content = f"© {self.words(15)}"
        content += "<input>" * (kind == "form" or kind == "notice" and self.chance(0.4))

        tags, class_names = BOILERPLATE[kind]
        style = (
            self.pick("semantic classes bare") if self.style == "mixed" else self.style
        )
        if style == "bare" and not is_inset:
            return self.unnamed(content)
        has_semantic_tag = kind in ("form", "imprint", "masthead", "menu", "sidebar")
        if style != "classes" and self.chance(0.9 if has_semantic_tag else 0.3):
            tag = self.pick(tags)
            class_attr = self.labelled(class_names) * self.chance(0.3)
        else:
            tag = self.pick(
                "div div div section" if "<" in content else "div div p p span"
            )
            class_attr = self.labelled(class_names)
        return (
            f"<{tag}{class_attr}>{content}</{tag}>"
            if tag != "span"
            else f"<hr><span{class_attr}>{content}</span><hr>"
        )

    def some_furniture(self, kinds: str, max_count: int) -> str:
        return "".join(self.furniture(kinds) for _ in self.times(0, max_count))

    def prose(self) -> str:
        return self.paragraph.format(self.words(self.length, kept=True))

    def passage(self) -> str:
        def render_items(template: str, max_words: int) -> str:
            return "".join(
                template.format(self.words(max_words, kept=True))
                for _ in self.times(1, 3)
            )

        match self.pick("prose " * 9 + PASSAGE_TYPES):
            case "prose":
                return self.prose()
            case "short":
                return f"<p{self.labelled(PROSE_CLASS_NAMES) * self.chance(0.3)}>{self.words(4, kept=True)}</p>"
            case "broken":
                return f"<p>{render_items('{}<br>', 20)}</p>"
            case "heading":
                class_attr = self.labelled(f"{TOPICS} comments cookies") * self.chance(
                    0.5
                )
                tag = self.pick("h2 h2 h3 h4")
                return f"<{tag}{class_attr}>{self.words(6, kept=True)}</{tag}>{self.prose()}"
            case "list":
                return self.rng.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(
                    render_items("<li>{}", 10)
                )
            case "links":
                return self.links(kept=True)
            case "linked":
                return f"<p><a href=/>{self.words(8, kept=True)}</a></p>"
            case "table":
                rows = (
                    "<tr>" + render_items(self.pick("<td>{} <td>{} <th>{}"), 3)
                    for _ in self.times(1, 2)
                )
                return f"<table>{''.join(rows)}</table>"
            case "pre":
                return f"<pre><span class=hljs-{self.pick('comment keyword')}>{self.words(20, kept=True)}</span></pre>"
            case "quote":
                return self.rng.choice(
                    ["<blockquote>{}</blockquote>", "<dl><dd>{}</dl>"]
                ).format(render_items("<p>{}</p>", 25))
            case "figure":
                return f"<figure><figcaption>{self.words(12, kept=True)}</figcaption></figure>"
            case "section":
                id_attr = f" id={self.pick(TOPICS)}{self.pick('-work -effects -notes -share') * self.chance(0.8)}"
                heading = f"<h2>{self.words(4, kept=True)}</h2>"
                return f"<section{id_attr * self.chance(0.7)}>{heading}{self.prose()}{self.passage()}</section>"
            case "box":
                class_attr = self.labelled(PROSE_CLASS_NAMES) * self.chance(0.5)
                return f"<div{class_attr}>{render_items(self.pick('{}<br> <p>{}</p>'), 40)}</div>"
        return self.furniture(
            "advert advert form hidden menu notice sharing sidebar", is_inset=True
        )

    def headline(self) -> str:
        if self.chance(0.1):
            return ""
        tag = (
            "div"
            if self.paragraph == "<div>{}</div>" and self.chance(0.5)
            else self.pick("h1 " * 9 + "h2")
        )
        title = f"<{tag}>{self.words(9, kept=True)}</{tag}>"
        if self.chance(0.75):
            return title
        if self.chance(0.4):
            title += f"<p>{self.words(25, kept=True)}</p>"
        if self.style == "bare":
            return self.unnamed(title)
        if self.chance(0.5):
            return f"<div class={self.pick(ARTICLE_CLASS_NAMES)}-header>{title}</div>"
        return f"<header>{title}{self.words(4) * self.chance(0.5)}</header>"

    def holder(self, content: str) -> str:
        if self.style == "bare" or self.chance(0.1):
            return self.unnamed(content)
        tag = (
            "div"
            if self.style == "classes"
            else self.pick("article article article main section div")
        )
        class_attr = self.labelled(ARTICLE_CLASS_NAMES) * (
            tag == "div" or self.chance(0.3)
        )
        misleading_id = f" id={self.pick('ads comments share sidebar social')}-{self.pick('enabled left off open')}"
        return f"<{tag}{class_attr}{misleading_id * self.chance(0.1)}>{content}</{tag}>"

    def article(self, is_loose: bool) -> str:
        header = (
            self.furniture("menu advert", is_inset=True) * self.chance(0.1)
            + self.headline()
        )
        header += self.furniture("advert sharing", is_inset=True) * self.chance(0.15)
        body = self.prose() + "".join(
            self.passage() for _ in self.times(0, self.rng.choice([1, 3, 8]))
        )
        if self.chance(0.2):
            body = (
                self.unnamed(body)
                if self.style == "bare"
                else f"<div{self.labelled(ARTICLE_CLASS_NAMES)}>{body}</div>"
            )
        content = (
            header
            + body
            + self.furniture("comments comments imprint sharing", is_inset=True)
            * self.chance(0.3)
        )
        return content if is_loose else self.holder(content)

    def page(self) -> str:
        layout = self.pick(
            "stacked " * 6
            + "columns " * 6
            + "loose loose loose table alone none frame plain"
        )
        if layout == "alone":
            return (
                self.article(is_loose=self.chance(0.5))
                if self.chance(0.7)
                else self.words(self.length, kept=True)
            )
        if layout == "frame":
            return self.furniture("masthead menu menu") + self.furniture(
                "imprint imprint notice"
            )
        if layout == "plain":
            sizes = [6, *(self.length * 4 for _ in self.times(1, 2))]
            divs = "".join(
                f"<div>{self.words(size, kept=True)}</div>" for size in sizes
            )
            return (
                self.some_furniture("menu", 1)
                + divs
                + f"<div>© {self.words(12)}</div>" * self.chance(0.7)
            )
        top = self.some_furniture("masthead menu menu notice advert", 3)
        bottom = self.some_furniture("imprint imprint notice", 2)
        middle = (
            self.article(is_loose=layout in ("loose", "table"))
            if layout != "none"
            else ""
        )
        left = self.some_furniture("menu sidebar", 1)
        right = self.some_furniture("advert form sidebar sidebar", 2)
        if layout == "table":
            cells = f"<td>{left}<td>{middle}<td>{right or self.filler()}"
            return f"<table><tr><td>{top}<tr>{cells}<tr><td>{bottom or self.filler()}</table>"
        middle += self.some_furniture(
            "advert comments comments comments form sharing", 2
        )
        if layout == "columns":
            columns = (
                left
                + self.holder(self.some_furniture("advert menu notice", 1) + middle)
                + right
            )
            wrappers = [
                "<form>{}</form>",
                "<div class=content-sidebar-wrap>{}</div>",
                *[self.unnamed("{}")] * 4,
            ]
            wrap = self.rng.choice(wrappers).format
            return (
                wrap(top + columns + bottom)
                if self.chance(0.3)
                else top + wrap(columns) + bottom
            )
        return top + middle + right + bottom


def example_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected article text, one block per line."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)
