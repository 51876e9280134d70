"""Labelled web pages to train main-text extraction on.

The pages are composed from the parts that sites have in common: an article among
menus, headers, footers, sidebars, notices, adverts, forms and reader comments.  Parts
are marked up as sites do it, by element or by class, and some have names that say
nothing, so that text and order count as well.  Some pages are laid out as one table.
"""

from __future__ import annotations

import random

_SURROUNDINGS = {
    "menu": ("nav", "nav menu navbar navigation breadcrumb breadcrumbs topnav toc pagination pager tabs", "links"),
    "header": ("header", "header masthead banner topbar logo branding site-header", "short"),
    "footer": ("footer", "footer copyright colophon site-footer legal bottom", "legal"),
    "sidebar": ("aside", "sidebar widget related recommended trending popular side rail", "mixed"),
    "notice": ("div", "cookie consent notice gdpr alert popup modal newsletter subscribe paywall message", "mixed"),
    "advert": ("div", "ad ad-slot ad-container ads advert advertisement sponsored promo sponsor adsense banner-ad", "mixed"),
    "form": ("form", "form search login signup contact search-form", "short"),
    "comments": ("section", "comments comment respond replies discussion disqus reactions comment-list", "prose"),
    "share": ("div", "share social sharing follow tags meta-links", "links"),
}
_ARTICLE = "article content post entry story main-content post-body article-body entry-content text body page-content"


def _words(draw: random.Random, low: int, high: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))


def _prose(draw: random.Random, low: int = 6, high: int = 120) -> str:
    return _words(draw, low, high).capitalize() + draw.choice("....!?")


def _lines(draw: random.Random, kind: str) -> list[str]:
    """Lines of a part of the surroundings, as markup."""
    if kind == "links":
        return [f'<a href="/{k}">{_words(draw, 1, 3)}</a>' for k in range(draw.randint(2, 8))]
    if kind == "short":
        return [_words(draw, 1, 5) for _ in range(draw.randint(1, 3))]
    if kind == "legal":
        return [draw.choice(["&copy; ", "© 2024 ", ""]) + _prose(draw, 2, 25)]
    if kind == "prose":
        return [_prose(draw, 3, 60) for _ in range(draw.randint(1, 5))]
    return [draw.choice([_prose(draw, 3, 40), _words(draw, 1, 6), f'<a href="#">{_words(draw, 2, 8)}</a>']) for _ in range(draw.randint(1, 4))]


def _part(draw: random.Random, name: str) -> str:
    tag, classes, kind = _SURROUNDINGS[name]
    way = draw.random()
    if way < 0.45:
        opening, tag = f"<{tag}" + (f' class="{draw.choice(classes.split())}"' if tag in ("div", "section") or draw.random() < 0.4 else ""), tag
    else:
        tag = draw.choice(["div", "section", "div"])
        opening = f'<{tag} {draw.choice(["class", "id"])}="{draw.choice(classes.split()) if way < 0.92 else "x" + str(draw.randint(1, 99))}"'
    item = draw.choice(["li", "p", "div"]) if kind != "links" else draw.choice(["li", "li", "span"])
    lines = _lines(draw, kind)
    if draw.random() < 0.35:
        return f"{opening}>{draw.choice(lines)}</{tag}>"
    inner = "".join(f"<{item}>{line}</{item}>" for line in lines)
    title = f"<h3>{_words(draw, 1, 3)}</h3>" if name in ("sidebar", "comments", "notice") and draw.random() < 0.6 else ""
    return f"{opening}>{title}{'<ul>' + inner + '</ul>' if item == 'li' else inner}</{tag}>"


def _article(draw: random.Random) -> tuple[str, list[str]]:
    """Markup of an article and its blocks."""
    tag, name = draw.choice([("article", ""), ("article", ""), ("main", ""), ("div", "c"), ("section", "c"), ("div", "x")])
    named = f' class="{draw.choice(_ARTICLE.split())}"' if name == "c" else f' class="x{draw.randint(1, 99)}"' if name else ""
    lines = [("h1", _words(draw, 2, 14))] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 9)):
        kind = draw.choices(["p", "h2", "li", "blockquote", "pre", "td"], [20, 2, 2, 1, 1, 1])[0]
        text = _words(draw, 1, 7) if kind == "h2" else _prose(draw, 1, 12) if kind in ("li", "td") or draw.random() < 0.2 else _prose(draw)
        lines.append((kind, text))
    wrap = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>")}
    inner = [f"{wrap.get(k, ('', ''))[0]}<{k}>{t}</{k}>{wrap.get(k, ('', ''))[1]}" for k, t in lines]
    if draw.random() < 0.15:
        # Adverts, sharing links and comments also stand at the end of articles,
        inner.append(_part(draw, draw.choice(["advert", "share", "comments", "sidebar", "form"])))
    while draw.random() < 0.25:
        # and some of them between paragraphs.
        inner.insert(draw.randint(1, len(inner)), _part(draw, draw.choice(["advert", "advert", "share", "notice", "sidebar"])))
    return f"<{tag}{named}>{''.join(inner)}</{tag}>", [t for _, t in lines]


def _table_page(draw: random.Random) -> tuple[str, list[str]]:
    """A page laid out as a table without telling names: a title, a menu beside the article, and a last line."""
    def cell(kind: str) -> str:
        lines = _lines(draw, kind)
        return f"<td>{draw.choice(['<br>', ' | ', ' ']).join(lines)}</td>" if draw.random() < 0.6 else f"<td>{''.join(f'<p>{x}</p>' for x in lines)}</td>"

    lines = [_prose(draw) for _ in range(draw.randint(1, 6))]
    title = [_words(draw, 2, 10)] * (draw.random() < 0.6)
    main = "<td>" + "".join(f"<h1>{t}</h1>" for t in title) + "".join(f"<p>{t}</p>" for t in lines) + "</td>"
    row = [cell("links"), main] + [cell("links")] * (draw.random() < 0.3)
    top = f"<tr>{cell('short')}</tr>" * (draw.random() < 0.6)
    return f"<table>{top}<tr>{''.join(row)}</tr>{'<tr>' + cell('legal') + '</tr>' if draw.random() < 0.6 else ''}</table>", title + lines


def sample_pages(count: int = 800, seed: int = 11) -> list[tuple[str, set[str]]]:
    """Pages with the texts of their article blocks; the same pages for the same seed."""
    draw, pages = random.Random(seed), []
    for _ in range(count):
        before = [n for n in ("notice", "header", "menu", "advert", "form", "share") if draw.random() < 0.45]
        after = [n for n in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if draw.random() < 0.45]
        if draw.random() < 0.1:
            body, lines = _table_page(draw)
        else:
            article, lines = _article(draw)
            body = "".join([*(_part(draw, n) for n in before), article, *(_part(draw, n) for n in after)])
        pages.append((f"<html><head><title>{_words(draw, 2, 8)}</title></head><body>{body}</body></html>", set(lines)))
    return pages
