"""Generated web pages with known main text, to train the extraction of main text.

Pages mix common ways to mark up an article and what surrounds it: with telling elements, with
telling classes on plain elements, or with the place on the page alone. ``data-main`` is 1 on what
holds the article and 0 on what holds anything else, also inside the article.
"""

from __future__ import annotations

import random

PAGES = 400

# Ways to open the element that holds each part; the tag closes it again.
CONTAINERS = {
    "article": ['article', 'main', 'div class="post-content"', 'div id="content"', 'div class="entry"',
                'section class="story-body"', 'div class="article-text"', 'article class="post"', 'div', 'td'],
    "head": ['header', 'div class="header"', 'div id="masthead"', 'div class="top-bar"', 'div role="banner"'],
    "menu": ['nav', 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumbs"', 'div'],
    "side": ['aside', 'div class="sidebar"', 'div class="widget"', 'div class="related-posts"', 'section class="more"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div id="advert-1"', 'aside class="sponsored"', 'div class="promo"'],
    "notice": ['div class="cookie-notice"', 'div id="consent"', 'div class="newsletter"', 'div class="alert"'],
    "form": ['form', 'form class="search"', 'form id="login"', 'div class="contact-form"'],
    "comment": ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div id="respond"'],
    "share": ['div class="share"', 'ul class="social"'],
    "foot": ['footer', 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div role="contentinfo"'],
}


class _Writer:
    def __init__(self, seed: int):
        self.rnd = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        """Invented words, now and then with a comma, closed like a sentence."""
        letters = [self.rnd.choice("bcdfghjklmnprstvwz") + self.rnd.choice("aeiouyéäöü") for _ in range(12)]
        n = self.rnd.randint(least, most)
        text = " ".join("".join(self.rnd.choices(letters, k=self.rnd.randint(1, 4))) + "," * (self.rnd.random() < 0.08)
                        for _ in range(n))
        return text.rstrip(",").capitalize() + self.rnd.choice(["."] * 6 + ["!", "?", ""])

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4).rstrip(".!?")}</a>' for i in range(self.rnd.randint(1, 9))]
        return self.rnd.choice(["<ul><li>{}</ul>", "<p>{}</p>", "<div>{}</div>"]).format(
            self.rnd.choice(["<li>", " | ", "</div><div>"]).join(items))

    def prose(self) -> str:
        most = self.rnd.choice([3, 12, 40, 120])
        text = self.words(1, most)
        if self.rnd.random() < 0.15:
            text = f'<a href="#">{self.words(1, 3)}</a> {text}'
        if self.rnd.random() < 0.2:
            text = f"<b>{text}" + self.rnd.choice(["</b>", "<br>"])
        return self.rnd.choice([f"<p>{text}</p>"] * 8 + [f"<p>{text}", f"<h2>{text}</h2>", f"<ul><li>{text}</li></ul>",
                                                        f"<blockquote>{text}</blockquote>", f"<div>{text}</div>"])

    def part(self, kind: str) -> str:
        opened = self.rnd.choice(CONTAINERS[kind])
        if kind in ("menu", "share"):
            inner = self.links()
        elif kind == "form":
            inner = f"<label>{self.words(1, 3)}</label><input name=q><button>{self.words(1, 2)}</button>"
        elif kind == "foot":
            inner = self.rnd.choice(["&copy; ", f"&copy; {self.words(1, 2)} &middot; ", "", "<p>"]) + self.words(2, 20) + self.rnd.choice(["", self.links()])
        elif kind == "comment":
            inner = "".join(f"<div>{self.words(1, 2)}</div><p>{self.words(2, 50)}</p>" for _ in range(self.rnd.randint(1, 6)))
        else:
            inner = self.rnd.choice([self.words(1, 25), f"<p>{self.words(3, 40)}</p>", self.links()])
        return f'<{opened} data-main="0">{inner}</{opened.split()[0]}>'

    def article(self) -> str:
        opened = self.rnd.choice(CONTAINERS["article"])
        blocks = [self.prose() for _ in range(self.rnd.choice([1, 2, 5, 9, 20]))]
        for kind in ("advert", "share", "side", "notice"):
            if self.rnd.random() < 0.12:
                blocks.insert(self.rnd.randint(1, len(blocks)), self.part(kind))
        if self.rnd.random() < 0.15:
            blocks.append(self.part("comment"))
        title = f"<h1>{self.words(2, 12)}</h1>" if self.rnd.random() < 0.8 else ""
        return f'<{opened} data-main="1">{title}{"".join(blocks)}</{opened.split()[0]}>'

    def page(self) -> str:
        def some(*kinds: str) -> str:
            return "".join(self.part(kind) for kind in kinds if self.rnd.random() < 0.45)

        before = some("notice", "head", "menu", "menu", "form", "advert", "side")
        after = some("share", "comment", "side", "advert", "form", "notice", "menu", "foot", "foot")
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{before}{self.article()}{after}</body></html>"


def labelled_pages(n: int = PAGES, seed: int = 0) -> list[str]:
    """``n`` pages, the same ones for the same seed."""
    return [_Writer(seed * 1_000_003 + i).page() for i in range(n)]
