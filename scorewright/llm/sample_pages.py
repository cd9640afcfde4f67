"""Made-up web pages whose main text is marked, to fit the page model on."""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN = "mainmark"  # name carried by the elements that hold main text
SYLLABLES = "ba be di do fa ge hi ka lo ma ne po ra se ti va wo zu".split()

# Names given to elements of each part; an empty one leaves the part to its tag and text.
WRAPPERS = ("main", "article", "div", 'div class="content"', 'div id="post-body"', 'section class="entry"', 'div class="c7"', "section")
# Names of other parts that wrappers of the main one carry too.
ASIDES = ("has-sidebar", "comments-open", "sidebar-right", "with-ads", "layout sidebar", "post-nav", "menu-closed", "widget")
MENUS = ("nav", 'ul class="menu"', 'div id="navbar"', 'div class="breadcrumbs"', "div")
HEADS = ("header", 'div class="masthead"', 'div id="header"')
SIDES = ("aside", 'div class="sidebar"', 'div class="widget related"', 'section class="popular"')
NOTICES = ('div class="cookie-notice"', 'div id="consent"', 'div class="newsletter"', 'div role="dialog"', 'div class="alert"')
ADVERTS = ('div class="ad"', 'div class="ads banner"', 'div id="sponsored"', 'aside class="promo"', 'p class="advert"')
TALKS = ('div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="discussion"')
FEET = ("footer", 'div class="footer"', 'div id="colophon"', 'div class="site-footer"')


class Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        pick = self.random
        return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) + pick.choice(("", "", "", "", ",", "."))
                        for _ in range(pick.randint(least, most))).capitalize() + "."

    def title(self, least: int, most: int) -> str:
        """Words as in menus and headings: mostly without a full stop."""
        text = self.words(least, most)
        return text if self.random.random() < 0.15 else text.rstrip(".,")

    def inside(self, opening: str, content: str) -> str:
        return f"<{opening}>{content}</{opening.split()[0]}>"

    def links(self, least: int, most: int) -> str:
        items = [f'<li><a href="/">{self.title(1, 3)}</a></li>' for _ in range(self.random.randint(least, most))]
        return self.inside("ul", "".join(items))

    def main_part(self) -> str:
        """A heading and paragraphs, some with lists, quotes, markup inside and unclosed tags."""
        pick, parts = self.random, []
        if pick.random() < 0.9:
            parts.append(f'<h{pick.choice("112")} class="{MAIN}">{self.title(3, 12)}</h1>'.replace("</h1>", ""))
            if pick.random() < 0.2:
                parts = [self.inside("header", f'<h1 class="{MAIN}">{self.title(3, 12)}</h1>')]
        for _ in range(pick.choice((1, 1, 2, 3, 5, 8, 14))):
            kind, text = pick.random(), self.words(1, pick.choice((4, 12, 40, 90)))
            if kind < 0.75:
                inner = pick.choice(("{}", "{}", "<b>{}</b>", "<b>{}<br>", '{} <a href="/">link</a>', "<em>{}</em> {}")).replace("{}", text)
                parts.append(f'<p class="{MAIN}">{inner}' + pick.choice(("</p>", "</p>", "")))
            elif kind < 0.83:
                parts.append(self.inside("ul", "".join(f'<li class="{MAIN}">{self.words(2, 14)}</li>' for _ in range(pick.randint(2, 6)))))
            elif kind < 0.9:
                parts.append(self.inside(f'blockquote class="{MAIN}"', text))
            elif kind < 0.95:
                parts.append(f'<h2 class="{MAIN}">{self.title(2, 6)}</h2>')
            else:
                parts.append(self.inside(pick.choice(ADVERTS), self.words(3, 25)))
        return "".join(parts)

    def side(self) -> str:
        pick = self.random
        more = f"<p>{self.words(5, 30)}</p>" if pick.random() < 0.5 else ""
        return self.inside(pick.choice(SIDES), f"<h3>{self.title(1, 3)}</h3>{more}{self.links(2, 6)}")

    def page(self) -> str:
        pick = self.random

        def maybe(chance: float, make) -> str:
            return make() if pick.random() < chance else ""

        before = [maybe(0.5, lambda: self.inside(pick.choice(HEADS), self.words(1, 4) + maybe(0.5, lambda: self.links(3, 6)))),
                  maybe(0.7, lambda: self.inside(pick.choice(MENUS), self.links(3, 9))),
                  maybe(0.3, lambda: self.inside(pick.choice(NOTICES), f"<p>{self.words(5, 30)}</p><button>{self.words(1, 1)}</button>")),
                  maybe(0.5, lambda: self.inside(pick.choice(ADVERTS), self.words(2, 30)))]
        main = self.main_part()
        for _ in range(pick.choice((1, 1, 2))):
            if "<div" in main[:9] or "<article" in main[:9] or "<section" in main[:9]:  # beside the article, inside the same part
                main += maybe(0.5, self.side)
            wrapper = "article" if "<header>" in main and "<article" not in main else pick.choice(WRAPPERS)
            if pick.random() < 0.25:
                wrapper = f'{wrapper.split()[0]} class="{pick.choice(("post", "content", "entry", "c7"))} {pick.choice(ASIDES)}"'
            main = self.inside(wrapper, main)
        if pick.random() < 0.15:  # columns of a table
            main = f"<table><tr><td>{self.links(2, 8)}</td><td>{main}</td></tr></table>"
        after = [maybe(0.4, self.side),
                 maybe(0.4, lambda: self.inside(pick.choice(TALKS), "".join(f'<div class="{pick.choice(("comment", "reply", "c2"))}"><b>{self.words(1, 2)}</b><p>{self.words(3, 50)}</p></div>' for _ in range(pick.randint(1, 6))))),
                 maybe(0.3, lambda: self.inside("form", f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>")),
                 maybe(0.8, lambda: self.inside(pick.choice(FEET), pick.choice(("&copy; ", "")) + self.words(2, 40) + maybe(0.4, lambda: self.links(2, 5))))]
        if pick.random() < 0.5:
            pick.shuffle(before)
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def sample_pages(n: int, seed: int = 7) -> Iterator[str]:
    writer = Writer(seed)
    return (writer.page() for _ in range(n))
