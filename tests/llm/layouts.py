"""Synthetic web pages in several layouts, each paired with its expected article text."""

from __future__ import annotations

import random

from tests.llm.build import prose

LAYOUTS = {
    "semantic": "<nav>{links}</nav><main><article>{title}{body}</article></main><aside>{other}</aside>",
    "unnamed comments": "<div>{links}</div><article>{title}{body}</article><div>{comments}</div><div>{other}</div>",
    "generated names": "<div class={noise}a>{other}</div><article>{title}{body}</article><div class={noise}>{comments}",
    "camel case": "<div id=cookieBar>{other}</div><div id=story>{title}{body}</div><div class=userComments>{comments}",
    "run together": "<div id=topnav>{other}</div><div class=entry>{title}{body}</div><ol class=commentlist>{comments}",
    "one form": "<form id=page><div id=menu>{links}</div><div id=text>{title}{body}</div><footer>{other}</footer>",
    "named wrapper": "<div class='page sidebar-left'><div class=post>{title}{body}</div><div id=sidebar>{other}</div>",
    "teasers": "<div class=report>{title}{body}</div><div>{links}</div><div><article><p>Read on.</p></article></div>",
    "table": "<table><tr><td>{links}</td><td class=middle>{title}{body}</td><td>{links}</td></tr></table>",
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a page with an ad inserted between paragraphs of varying length."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return prose(rng.randrange(10**6), rng.randint(min_words, max_words))

    title = make_text(2, 8)
    paragraphs = [
        make_text(40, 80),
        *(make_text(2, 30) for _ in range(rng.randint(2, 5))),
    ]
    body = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    body.insert(rng.randrange(1, len(body)), f"<div class=ad>{make_text(5, 20)}</div>")
    markup = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        body="".join(body),
        links="".join(f"<div><a href=/x>{make_text(1, 3)}</a></div>" for _ in range(6)),
        comments="".join(f"<div><p>{make_text(20, 60)}</p></div>" for _ in range(3)),
        other=make_text(15, 30),
        noise="".join(rng.choices("bcdfghjk", k=8)),
    )
    return markup, "\n".join([title, *paragraphs])
