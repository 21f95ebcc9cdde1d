"""Main text of web pages: a recurrent network labels every block of a page as content or not.

A block is a run of text without a block-level tag in it.  Its input is the path of open tags
with their classes and ids, hashed, its words, hashed, and a few measures such as its length and how much of it is
link text.  A bidirectional LSTM reads a page's blocks from both ends, so each label takes the
whole page into account.

The network is small and plain numpy.  It is trained on the spot, always the same way, on
pages that are composed from common layouts with invented words, half of them with
tags that tell their purpose and half with class names only.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderly.llm.words import in_pieces

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Tags whose content is no text of the page, those of them that hold no tags, those without an end, and those that don't end a block.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select"}
RAW = {"script", "style", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Sizes of the hashed vectors of tag paths and words, and of the network's state.
PATHS, WORDS, MEASURES, STATE = 64, 24, 6, 16

Block = tuple[tuple[str, ...], str, int]


def tags_of(page: str) -> Iterator[re.Match]:
    """Tags and comments, without what looks like them in scripts and the like."""
    at = 0
    while tag := TAG.search(page, at):
        yield tag
        at, name = tag.end(), (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)


def hidden_ends(tags: list[re.Match]) -> dict[int, int]:
    """Where hidden elements end, by their start; those without an end tag of their own are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in HIDDEN}
    for tag in tags:
        name = (tag[2] or "").lower()
        if name not in HIDDEN:
            continue
        if not tag[1] and not (name == "svg" and tag[3].endswith("/")):
            opened[name].append(tag.start())
        elif tag[1] and opened[name]:
            ends[opened[name].pop()] = tag.end()
    return ends


def blocks(page: str) -> list[Block]:
    """Names on the way to each block from the root, its text with single spaces, and its characters of link text."""
    found, path, parts, links, at = [], [], [], 0, 0

    def close() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((tuple(n for tag in path for n in tag[1]), text, links))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        links += len(text) if any(tag[0] == "a" for tag in path) else 0

    tags = list(tags_of(page))
    ends = hidden_ends(tags)
    for tag in tags:
        if tag.start() < at:  # in a hidden element
            continue
        if tag.start() > at:
            add(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN and not tag[1]:
            at = ends.get(tag.start(), len(page) if name in RAW else at)
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            if any(open_[0] == name for open_ in path):
                while path.pop()[0] != name:
                    pass
        elif name not in VOID:
            if path and path[-1][0] == name and name in ("p", "li", "tr", "td", "option", "dt", "dd"):
                path.pop()
            names = [w.lower() for m in NAMED.findall(tag[3]) for w in re.findall(r"[A-Za-z]+", "".join(m))]
            path.append((name, [name, *names]))
    add(page[at:])
    close()
    return found


@lru_cache(maxsize=100_000)
def _place(name: str, size: int) -> int:
    return zlib.crc32(name.encode()) % size


def vectors(page: list[Block]) -> np.ndarray:
    """One row of input for each block."""
    out = np.zeros((len(page), PATHS + WORDS + MEASURES), np.float32)
    for k, (path, text, links) in enumerate(page):
        for name in path:
            out[k, _place(name, PATHS)] = 1
        words = text.lower().split(" ")
        out[k, PATHS : PATHS + WORDS] = np.bincount([_place(word, WORDS) for word in words], minlength=WORDS) / len(words)
        out[k, -MEASURES:] = (np.log1p(len(text)) / 8, min(1, links / len(text)), text.count(",") / len(words), text[-1] in ".!?:", k / len(page), 1)
    return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, and which of their places hold a block."""
    length = max(map(len, pages))
    x, real = np.zeros((length, len(pages), pages[0].shape[1]), np.float32), np.zeros((length, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, 1
    return x, real


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm(x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each block; padding leaves the state at zero, so a page may start after it."""
    h = c = np.zeros((x.shape[1], STATE), np.float32)
    given, states, steps = x @ w, np.zeros((*x.shape[:2], STATE), np.float32), []
    for t in range(len(x)):
        z = given[t] + h @ u
        i, f, o = (sigmoid(z[:, k * STATE : (k + 1) * STATE]) for k in range(3))
        g = np.tanh(z[:, 3 * STATE :])
        new = (f * c + i * g) * real[t]
        steps.append((h, c, i, f, o, g, new))
        c, h = new, o * np.tanh(new)
        states[t] = h
    return states, steps


def lstm_back(x: np.ndarray, real: np.ndarray, u: np.ndarray, steps: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of both weight matrices, given those of the states."""
    dz, du = np.zeros((*x.shape[:2], 4 * STATE), np.float32), np.zeros_like(u)
    dh = dc = np.zeros((x.shape[1], STATE), np.float32)
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, new = steps[t]
        dh = dh + slope[t]
        tanh = np.tanh(new)
        dnew = (dc + dh * o * (1 - tanh**2)) * real[t]
        dz[t] = np.hstack([dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh * tanh * o * (1 - o), dnew * i * (1 - g**2)])
        du += h.T @ dz[t]
        dh, dc = dz[t] @ u.T, dnew * f
    return np.einsum("tnd,tnz->dz", x, dz, optimize=True), du


def scores(model: list[np.ndarray], x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Probability that each block is content."""
    w1, u1, w2, u2, out = model
    forth, steps1 = lstm(x, real, w1, u1)
    back, steps2 = lstm(x[::-1], real[::-1], w2, u2)
    both = np.concatenate([forth, back[::-1], np.ones_like(real)], axis=2)
    return sigmoid(both @ out), (both, steps1, steps2)


def training_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page of invented words in one of many layouts, and the texts of its content blocks."""
    sounds = rng.choice(["th er on an re he in ed nd ha", "ei ch en sch ung ver zu be ge", "que le ai eu re oi é ment", "os ar la ción de ue ado ra"]).split()
    word = lambda: "".join(rng.choice(sounds) for _ in range(rng.randint(1, 4)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    sentence = lambda a, b: (words(a, b) + rng.choice([".", ".", ".", "!", "?", ", " + word() + "."])).capitalize()
    said = lambda: " ".join(sentence(1, 18) for _ in range(rng.randint(1, 8)))
    semantic = rng.random() < 0.5

    def box(tag: str, names: str, inside: str) -> str:
        if semantic:
            return f"<{tag}>{inside}</{tag}>"
        return f'<{rng.choice(["div", "section", "div"])} {rng.choice(["class", "id"])}="{rng.choice(names.split())}">{inside}</div>'

    def links(n: int) -> str:
        each = [f'<a href="/{word()}">{words(1, 3)}</a>' for _ in range(n)]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in each) + "</ul>" if rng.random() < 0.7 else rng.choice([" | ", " ", ""]).join(each)

    title, content = sentence(2, 12), []
    body = [f"<h1>{title}</h1>"] if rng.random() < 0.85 else []
    content += [title] * len(body)
    for _ in range(rng.randint(1, 12)):
        text = said()
        content.append(text)
        kind = rng.choice(["p"] * 8 + ["li", "blockquote", "h2", "pre", "td", "figcaption"])
        shown = text if rng.random() < 0.8 else f"<b>{text}" + "</b>" * rng.randint(0, 1) + "<br>" * rng.randint(0, 1)
        body.append({"li": f"<ul><li>{shown}</li></ul>", "td": f"<table><tr><td>{shown}</td></tr></table>"}.get(kind, f"<{kind}>{shown}</{kind}>" if rng.random() < 0.9 else f"<p>{shown}"))
    advert = lambda: f'<div class="{rng.choice(["ad", "ads", "advert", "sponsored", "promo", "banner"])}">{rng.choice([said, lambda: words(2, 12)])()}</div>'
    if rng.random() < 0.2:
        body.insert(rng.randrange(len(body) + 1), advert())
    notice = lambda: f'<div class="{rng.choice(["notice", "cookie", "cookie-banner", "consent", "alert", "popup", "newsletter", "subscribe"])}"><p>{said()}</p><button>{word()}</button></div>'
    form = lambda: f'<form action="/{word()}"><label>{words(1, 3)}</label><input name="q"><button>{word()}</button></form>'
    side = lambda: box("aside", "sidebar related widget recommended trending aside share tags", f"<h3>{words(1, 4)}</h3>" + rng.choice([links(rng.randint(2, 8)), f"<p>{said()}</p>"]))
    comments = lambda: f'<{rng.choice(["div", "section"])} {rng.choice(["class", "id"])}="{rng.choice(["comments", "comment-list", "replies", "discussion", "responses"])}">' + "".join(
        f'<{rng.choice(["div", "article", "li"])} class="comment"><p>{said()}</p></div>' for _ in range(rng.randint(1, 6))) + "</div>"
    top = [lambda: box("nav", "menu nav navbar navigation topnav breadcrumb", links(rng.randint(3, 10))), advert, notice, form,
           lambda: box("header", "header masthead site-header top", f"<p>{sentence(1, 9)}</p>" + links(rng.randint(0, 4))), side]
    end = [comments, advert, notice, form, side, lambda: box("nav", "menu nav pagination", links(rng.randint(2, 6)))]
    before = "".join(rng.choice(top)() for _ in range(rng.randint(0, 4)))
    after = "".join(rng.choice(end)() for _ in range(rng.randint(0, 3)))
    foot = box("footer", "footer bottom copyright site-footer legal", f"&copy; {sentence(2, 14)} &middot; {sentence(1, 10)}") if rng.random() < 0.8 else ""
    main = box(rng.choice(["article", "main", "article"]), "content article post entry story main body text", "".join(body)) if rng.random() < 0.95 else "".join(body)
    return f"<html><head><title>{title if rng.random() < 0.9 else words(1, 5)}</title></head><body>{before}{main}{after}{foot}</body></html>", {" ".join(c.split()) for c in content}


@lru_cache(maxsize=1)
def trained(pages: int = 1200, epochs: int = 8, seed: int = 7) -> list[np.ndarray]:
    """The network's weights after training on ``pages`` composed pages."""
    rng, draw = random.Random(seed), np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        page, content = training_page(rng)
        found = blocks(page)
        examples.append((vectors(found), np.array([[text in content and "title" not in path] for path, text, _ in found], np.float32)))
    inputs = PATHS + WORDS + MEASURES
    model = [draw.normal(0, 0.15, shape).astype(np.float32) for shape in ((inputs, 4 * STATE), (STATE, 4 * STATE)) * 2 + ((2 * STATE + 1, 1),)]
    mean, square, step = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model], 0
    for epoch in range(epochs):
        order = sorted(draw.permutation(pages), key=lambda k: len(examples[k][0]) // 8)
        batches = [order[a : a + 24] for a in range(0, pages, 24)]
        for batch in draw.permutation(len(batches)):
            some = [examples[k] for k in batches[batch]]
            (x, real), (y, _) = padded([e[0] for e in some]), padded([e[1] for e in some])
            guess, (both, steps1, steps2) = scores(model, x, real)
            slope = (guess - y) * real / real.sum()
            states = slope @ model[4].T
            w1, u1 = lstm_back(x, real, model[1], steps1, states[:, :, :STATE])
            w2, u2 = lstm_back(x[::-1], real[::-1], model[3], steps2, states[::-1, :, STATE : 2 * STATE])
            step += 1
            for k, slopes in enumerate((w1, u1, w2, u2, np.einsum("tnd,tno->do", both, slope))):
                mean[k] = 0.9 * mean[k] + 0.1 * slopes
                square[k] = 0.99 * square[k] + 0.01 * slopes**2
                model[k] = model[k] - 0.02 * 0.75**epoch * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(model: list[np.ndarray], pages: list[str]) -> list[str]:
    """The content blocks of each page, joined by an empty line."""
    found = [blocks(p) for p in pages]
    out, order = [""] * len(pages), sorted((k for k in range(len(pages)) if found[k]), key=lambda k: len(found[k]))
    at = 0
    while at < len(order):  # pages of similar length together, up to 20,000 places at once
        end = at + 1
        while end < len(order) and end - at < 256 and len(found[order[end]]) * (end + 1 - at) <= 20_000:
            end += 1
        part = order[at:end]
        guess = scores(model, *padded([vectors(found[k]) for k in part]))[0]
        for n, k in enumerate(part):
            out[k] = "\n\n".join(text for (_, text, _), score in zip(found[k], guess[:, n, 0], strict=False) if score > 0.5)
        at = end
    return out


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Character references are decoded and white space in a block becomes one space.  A page without content, or a
    null one, has an empty text.  Repeated rows are returned each; other columns are not read; an empty table gives no rows.
    """
    model = trained()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "html"):
            texts = main_texts(model, [p or "" for p in batch["html"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = StructType([StructField("page_id", pages.schema[id].dataType), StructField("url", pages.schema[url].dataType), StructField("text", StringType())])
    return pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(page).alias("html")).mapInArrow(run, schema)
