"""Web pages made up for training the main-text extractor: many layouts with meaningless words.

Elements that belong to the main text carry the attribute `data-main`, which no feature reads.
"""

from __future__ import annotations

import random

_CONTENT = ["content", "post-content", "entry-content", "article-body", "story", "main-content", "post", "article", "text", ""]
_SIDE = {
    "nav": ["menu", "navbar", "main-nav", "breadcrumbs", ""],
    "header": ["header", "site-header", "masthead", ""],
    "footer": ["footer", "site-footer", "copyright", ""],
    "aside": ["sidebar", "widget", "related", ""],
    "form": ["search", "newsletter", "subscribe", "login", ""],
    "section": ["comments", "comment-list", "related-posts", "share"],
    "div": ["ad", "ads", "advert", "banner", "sponsored", "promo", "cookie-notice", "consent", "menu", "nav", "sidebar", "footer", "header",
            "comments", "comment", "replies", "share", "social", "related", "newsletter", "popup", "notice", "breadcrumb", "widget"],
}


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choices("aeinorst", k=r.randint(2, 9))) for _ in range(r.randint(low, high))]
    return " ".join(words).capitalize() + r.choice([".", ".", ".", "", "!", "?"])


def _side(r: random.Random, inside: bool = False) -> str:
    tag = r.choice(["div", "div", "div", "section", "aside", "form"] if inside else list(_SIDE))
    name = r.choice(_SIDE[tag])
    label = f' {r.choice(["class", "id"])}="{name}"' if name else ""
    links = "".join(f'<li><a href="/x">{_words(r, 1, 3)}</a></li>' for _ in range(r.randint(2, 8)))
    texts = "".join(f"<p>{_words(r, 2, 60)}</p>" for _ in range(r.randint(1, 5)))
    inner = r.choice([f"<ul>{links}</ul>", _words(r, 1, 30), texts, f"<h3>{_words(r, 1, 4)}</h3>{texts}", f"<p>{_words(r, 2, 12)}</p>"])
    return f"<{tag}{label}>{inner}{'<input name=q><button>Go</button>' if tag == 'form' else ''}</{tag}>"


def training_page(seed: int) -> str:
    """One page, or just its main text as a fragment; the same seed gives the same page."""
    r = random.Random(seed)
    parts = [f"<h1 data-main>{_words(r, 3, 12)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.randint(1, 14)):
        kind, mark = r.random(), "data-main"
        text = _words(r, 1, r.choice([4, 30, 120]))
        if kind < 0.75:
            parts.append(f"<p {mark}>{text}</p>")
        elif kind < 0.82:
            parts.append(f"<h2 {mark}>{_words(r, 1, 8)}</h2>")
        elif kind < 0.88:
            parts.append(f"<ul {mark}>" + "".join(f"<li {mark}>{_words(r, 1, 15)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote {mark}><p {mark}>{text}</p></blockquote>")
        elif kind < 0.95:
            parts.append(f"<table {mark}><tr {mark}><td {mark}>{_words(r, 1, 4)}</td><td {mark}>{_words(r, 1, 4)}</td></tr></table>")
        else:
            parts.append(f"<div {mark}>{text}</div>")
        if r.random() < 0.2:
            parts.append(_side(r, inside=True))
    tag = r.choice(["article", "main", "div", "div", "div", "section"])
    name, plain = r.choice(_CONTENT) if r.random() < 0.6 else "", r.random()
    label = f' class="{name}"' if name else ""
    if plain < 0.1:
        body = "".join(parts)
    elif plain < 0.15:
        body = f"<main data-main><section data-main>{''.join(parts)}</section></main>"
    elif plain < 0.22:
        body = "<br>".join(f"<span data-main>{_words(r, 8, 60)}</span>" for _ in range(r.randint(1, 8)))
    elif plain < 0.32 and parts[1:]:
        body = f"{parts[0]}<{tag} data-main{label}>{''.join(parts[1:])}</{tag}>"
    else:
        body = f"<{tag} data-main{label}>{''.join(parts)}</{tag}>"
    before, after = ("".join(_side(r) for _ in range(r.choice([0, 0, 1, 2, 3, 4]))) for _ in range(2))
    if r.random() < 0.1:
        return body
    for _ in range(r.randint(0, 2)):
        body = f'<div class="{r.choice(["wrap", "container", "row", "page", "col"])}">{_side(r) if r.random() < 0.5 else ""}{body}</div>'
    return f"<html><head><title>{_words(r, 2, 9)}</title></head><body>{before}{body}{after}</body></html>"
