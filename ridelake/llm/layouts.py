"""Invented page layouts with known main text, to train the extraction model.

The layouts follow common ways to build article pages: with and without
semantic elements, with telling, misleading and meaningless class names,
with short and long paragraphs, and with menus, adverts, notices, forms and
comments before, inside and after the article. Main text carries the
attribute ``data-main``.
"""

from __future__ import annotations

import numpy as np

MARK = "data-main"
_MAIN = ["article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"',
         'div class="article-body"', 'div class="story"', 'section class="post-content"', 'div class="text"', "div",
         "section", 'div role="main"', 'div itemprop="articleBody"']
_WRAPPERS = ["", "", "div", 'div class="container"', 'div id="page"', 'div class="row"', 'div class="wrapper main"']
_MENU = ["nav", 'div class="menu"', 'div class="navbar"', 'ul class="nav"', 'div class="breadcrumbs"', 'div id="topnav"',
         'div role="navigation"', "div"]
_HEADER = ["header", 'div class="header"', 'div id="masthead"', 'div class="site-header"', 'div class="top-bar"', 'div role="banner"']
_FOOTER = ["footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright"', 'div role="contentinfo"', 'footer class="page-footer"']
_SIDE = ["aside", 'div class="sidebar"', 'div class="widget"', 'div class="related"', 'aside class="popular-posts"',
         'div id="side"', 'section class="recommended"', 'div role="complementary"']
_ADVERT = ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div id="ad-top"', 'div class="banner"',
           'div class="sponsored"', 'div class="promo-box"', 'aside class="advertisement"', 'section class="ad"', 'p class="ad"']
_NOTICE = ['div class="cookie-notice"', 'div class="notice"', 'div class="alert"', 'div id="consent"', 'div class="gdpr"',
           'div role="dialog"', 'div class="popup"', 'div class="paywall-message"', 'p class="notice"']
_FORM = ["form", 'form class="search"', 'div class="newsletter"', 'div class="subscribe"', 'form id="login"']
_COMMENTS = ['section id="comments"', 'div class="comments"', 'div class="comment-list"', 'ol class="commentlist"',
             'div id="discussion"', 'section class="responses"', 'div class="reader-comments"']
_SHARE = ['div class="share"', 'div class="social"', 'ul class="tags"', 'div class="post-meta"', 'div class="pager"']


class _Page:
    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)

    def pick(self, options: list[str]) -> str:
        return options[self.rng.integers(len(options))]

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def words(self, low: int, high: int, stop: bool = True) -> str:
        sizes = self.rng.integers(2, 10, self.rng.integers(low, high + 1))
        text = " ".join("abcdefghij"[:n] + ("," if self.chance(0.07) else "." if stop and self.chance(0.08) else "") for n in sizes)
        return text + ("." if stop else "")

    def element(self, opening: str, inner: str, main: bool = False) -> str:
        if not opening:
            return inner
        tag = opening.split()[0]
        end = "" if tag in ("p", "li") and self.chance(0.1) else f"</{tag}>"
        return f"<{opening}{' ' + MARK if main else ''}>{inner}{end}"

    def links(self, low: int, high: int) -> str:
        item = self.pick(["li", "li", "div", ""])
        parts = [self.element(item, f'<a href="/x">{self.words(1, 5, False)}</a> ') for _ in range(self.rng.integers(low, high + 1))]
        return self.element("ul" if item == "li" else "", "".join(parts))

    def article_part(self) -> str:
        kind = self.rng.random()
        low, high = (1, 4) if self.chance(0.2) else (5, 40) if self.chance(0.5) else (30, 150)
        text = self.words(low, high)
        if self.chance(0.2):
            text = f"<b>{text}" + self.pick(["</b>", "<br>"])
        if self.chance(0.15):
            text += f' <a href="/y">{self.words(1, 4, False)}</a> {self.words(1, 12)}'
        if kind < 0.75:
            return self.element("p", text, True)
        if kind < 0.83:
            return self.element(self.pick(["h2", "h3"]), self.words(1, 8, False), True)
        if kind < 0.89:
            return self.element(self.pick(["ul", "ol"]), "".join(self.element("li", self.words(1, 20), True) for _ in range(self.rng.integers(1, 6))), True)
        if kind < 0.93:
            return self.element("blockquote", self.element(self.pick(["", "p"]), text, True), True)
        if kind < 0.96:
            return self.element("figure", "<img src=x>" + self.element("figcaption", self.words(2, 12), True), True)
        if kind < 0.98:
            rows = "".join(self.element("tr", "".join(self.element("td", self.words(1, 3, False), True) for _ in range(3)), True) for _ in range(3))
            return self.element("table", rows, True)
        return self.element(self.pick(["pre", "div"]), text, True)

    def clutter(self) -> str:
        kind = self.rng.integers(7)
        text = self.element(self.pick(["", "", "p"]), self.words(2, 40))
        if kind == 0:
            return self.element(self.pick(_SIDE), self.element(self.pick(["", "h3"]), self.words(1, 4, False)) + self.links(2, 8))
        if kind == 1:
            return self.element(self.pick(_SIDE), text)
        if kind == 2:
            return self.element(self.pick(_FORM), f"<label>{self.words(1, 5, False)}</label><input name=q>" + text * self.chance(0.5))
        if kind == 3:
            return self.element(self.pick(_NOTICE), text)
        if kind == 4:
            return self.element(self.pick(_SHARE), self.links(1, 5) if self.chance(0.6) else self.words(1, 8, False))
        return self.element(self.pick(_ADVERT), text)

    def comments(self) -> str:
        one = lambda: self.element(self.pick(['div class="comment"', "li", "div", "article"]), self.element(
            self.pick(["div", "span", "h4"]), self.words(1, 3, False)) + "".join(
            self.element("p", self.words(2, 70)) for _ in range(self.rng.integers(1, 3))))
        return self.element(self.pick(_COMMENTS), self.element("h3", self.words(1, 3, False)) + "".join(one() for _ in range(self.rng.integers(1, 7))))

    def html(self) -> str:
        title = self.element("h1", self.words(2, 14, False), True)
        if self.chance(0.2):
            title = self.element(self.pick(["header", 'div class="article-header"']), title, True)
        body = [self.article_part() for _ in range(self.rng.integers(1, 4) if self.chance(0.3) else self.rng.integers(3, 25))]
        for _ in range(self.rng.integers(0, 3) if self.chance(0.5) else 0):
            body.insert(self.rng.integers(len(body) + 1), self.clutter())
        inner = "".join(body)
        if self.chance(0.15):
            inner = self.element(self.pick(["div", 'div class="body"', "section"]), inner, True)
        late = self.comments() if self.chance(0.35) else ""
        inside = self.chance(0.3)
        main = self.element(self.pick(_MAIN), title * self.chance(0.9) + inner + late * inside, True) + late * (not inside)
        before, after = "", ""
        if self.chance(0.5):
            before += self.element(self.pick(_HEADER), self.element(self.pick(["", "h1", "p", "div"]), self.words(1, 8, False))
                                   + self.links(0, 5))
        if self.chance(0.85):
            before += self.element(self.pick(_MENU), self.links(2, 12))
        for _ in range(self.rng.integers(0, 3)):
            before += self.clutter()
        for _ in range(self.rng.integers(0, 3)):
            after += self.clutter()
        middle = self.element(self.pick(_WRAPPERS), before * (inside := self.chance(0.3)) + main + after, True)
        foot = self.element(self.pick(_FOOTER), self.pick(["&copy; ", ""]) + self.words(2, 25) + self.links(0, 6)) if self.chance(0.9) else ""
        return f"<html><body>{before * (not inside)}{middle}{foot}</body></html>"


def invented_page(seed: int) -> str:
    """The page with number ``seed``; the same number gives the same page."""
    return _Page(seed).html()
