"""Composed pages with known main text, on which the extraction model is fitted.

Their words are random letters: the model learns where text stands, how it is
linked and how elements are named, never what it says.
"""

from __future__ import annotations

import random

MAIN_NAMES = ["article", "content", "main-content", "post-body", "entry-content", "story",
              "article-body", "text", "post", ""]
# Kinds of side content: tags it stands in, and names its authors give it.
SIDE_PARTS = {
    "menu": (["nav", "div", "ul", "header"], ["menu", "nav", "navbar", "breadcrumb", "top-links"]),
    "header": (["header", "div"], ["header", "site-header", "masthead", "banner", "logo"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "legal", ""]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "related", "popular", "more"]),
    "notice": (["div", "section", "aside"], ["cookie", "notice", "consent", "newsletter", "alert",
                                             "popup", "subscribe"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo"]),
    "form": (["form", "div"], ["search", "login", "signup", "form", "contact"]),
    "comments": (["section", "div", "ol"], ["comments", "comment-list", "discussion", "replies",
                                            "responses"]),
}


def _words(rng: random.Random, count: int) -> str:
    text = " ".join("".join(rng.choices("aeinorstlhdcumpé", k=rng.randint(1, 9)))
                    for _ in range(count))
    return text.capitalize() + rng.choice([".", ".", ".", "?", "!", ""])


def _prose(rng: random.Random) -> str:
    return " ".join(_words(rng, rng.randint(3, 18)) for _ in range(rng.choice([1, 1, 2, 4, 8])))


def _named(rng: random.Random, tag: str, names: list[str], inner: str) -> str:
    name = rng.choice(names)
    where = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
    return f"<{tag}{where}>{inner}</{tag}>"


def _links(rng: random.Random) -> str:
    items = "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 4))}</a></li>'
                    for _ in range(rng.randint(2, 9)))
    return f"<ul>{items}</ul>"


def _side(rng: random.Random, kind: str) -> str:
    tags, names = SIDE_PARTS[kind]
    tag = rng.choice(tags)
    inner = {
        "menu": lambda: _links(rng),
        "header": lambda: rng.choice([_words(rng, 3), f"<p>{_words(rng, 5)}</p>" + _links(rng)]),
        "footer": lambda: "&copy; " + _words(rng, 2) + " &middot; " + _prose(rng),
        "sidebar": lambda: f"<h3>{_words(rng, 2)}</h3>" + rng.choice(
            [_links(rng), f"<p>{_prose(rng)}</p>"]),
        "notice": lambda: rng.choice([f"<p>{_prose(rng)}</p>", _prose(rng)])
        + rng.choice(["", "<button>Ok</button>"]),
        "advert": lambda: rng.choice([_prose(rng), f"<p>{_prose(rng)}</p>"]),
        "form": lambda: f"<label>{_words(rng, 2)}</label><input><button>{_words(rng, 1)}</button>",
        "comments": lambda: f"<h3>{_words(rng, 2)}</h3>" + "".join(
            _named(rng, "div", ["comment", "reply", ""], f"<p>{_prose(rng)}</p>")
            for _ in range(rng.randint(1, 6))),
    }[kind]()
    if tag == "ul":
        inner = inner.removeprefix("<ul>").removesuffix("</ul>")
    return f"<!--side-->{_named(rng, tag, names, inner)}<!--/side-->"


def compose_page(rng: random.Random) -> str:
    """One page; comments mark where side content begins and ends."""
    blocks = [f"<h1>{_words(rng, rng.randint(2, 9))}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 20])):
        text = rng.choice([_prose, _prose, _prose, lambda r: _words(r, r.randint(1, 5))])(rng)
        if rng.random() < 0.15:
            text += f' <a href="/y">{_words(rng, 3)}</a> {_words(rng, 6)}'
        blocks.append(rng.choices([
            f"<p>{text}</p>", f"<p><b>{text}<br>", f"<h2>{_words(rng, 4)}</h2><p>{text}</p>",
            f"<blockquote><p>{text}</p></blockquote>", f"<ul><li>{text}</li><li>{text}</li></ul>",
            f"<div>{text}</div>", f"<table><tr><td>{text}</td><td>{_words(rng, 2)}</td></tr></table>",
        ], [12, 2, 2, 1, 1, 2, 1])[0])
    for kind in ("advert", "notice", "sidebar", "form"):
        if rng.random() < 0.12:
            blocks.insert(rng.randint(1, len(blocks)), _side(rng, kind))
    main = _named(rng, rng.choice(["article", "article", "main", "div", "section"]), MAIN_NAMES,
                  "".join(blocks))
    if rng.random() < 0.3:
        main = f"<main>{main}</main>" if rng.random() < 0.5 else f"<div>{main}</div>"
    chosen = lambda kinds: "".join(_side(rng, k) for k in kinds if rng.random() < 0.55)
    before = chosen(["notice", "header", "menu", "form", "advert", "sidebar"])
    after = chosen(["comments", "sidebar", "advert", "form", "notice", "menu", "footer"])
    body = rng.choices([before + main + after, main, "".join(blocks)], [16, 1, 1])[0]
    return f"<html><head><title>{_words(rng, 3)}</title></head><body>{body}</body></html>"
