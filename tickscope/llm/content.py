"""Main text of web pages as the best-scoring contiguous run of words and tags.

A page is read as a sequence of words and tags. Every token has a weight learnt
from labelled pages: how much more often it stands inside the main text than
outside. Words of content score positive, tags of the page's frame negative. One
linear scan finds the contiguous region with the highest sum.

A word is known by the element it stands in (``nav``, ``article``,
``div.ad`` and so on), so advertisements or forms inside the region are left out
as well. Pages that mark their main text with ``<article>`` serve as the
labelled ones; other pages are extracted with the same weights.

NULL, empty and wordless pages give an empty text. Character references are
decoded, white space within a block becomes one space, and blocks are joined by a
line feed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm._tables import map_batches, read

SAMPLE_PAGES = 1000
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|title|textarea|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.IGNORECASE)
# Elements that start a new block of text, and those that can hold a part of the page's frame.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd div section article main header footer nav aside form table tr td th "
             "blockquote pre figure figcaption hr body address fieldset".split())
HOLDERS = set("article main section div header footer nav aside form figure body table fieldset button select".split())
# Holders that are never main text, for those that the labelled pages do not show: by element, or by a class, id
# or role made of words for the frame and words for a place or shape ("left-sidebar", "adSlot2", not "social-science").
FRAME_TAGS = set("nav header footer aside form button select fieldset".split())
FRAME_WORDS = set("ad ads advert adverts advertisement advertising banner sponsor sponsored sponsors cookie cookies consent notice popup "
                  "comment comments menu nav navbar navigation breadcrumb breadcrumbs sidebar footer share sharing social related promo "
                  "newsletter complementary contentinfo search".split())
PLAIN_WORDS = set("left right top bottom upper lower inner outer site page global main primary secondary user reader box block wrapper wrap "
                  "container holder list area section panel widget bar button buttons link links item items row column col module slot unit "
                  "post posts article articles story stories news icon icons".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Those that never wrap the main text, however much text they hold.
ALWAYS_FRAME = {"nav", "header", "footer", "aside", "button", "select"}


def _names_frame(name: str) -> bool:
    words = {word.lower() for word in WORD.findall(name)}
    return bool(words & FRAME_WORDS) and words <= FRAME_WORDS | PLAIN_WORDS


def _frame_parts(frame: list[bool], keys: list[str], parents: list[int], words: list[int]) -> list[bool]:
    """By holder, parents first: whether it is a part of the frame. ``words`` counts text outside links.

    ``frame`` tells which holders are by their element or names.

    A name such as ``form.aspnetForm`` or ``div.with-sidebar`` may also belong to a wrapper of the main
    text: a holder around the longest article or main element, or with most of the text, is no frame.
    """
    tags = [key.split(".")[0] for key in keys]
    home = 0
    for tag in ("main", "article"):
        longest = max((i for i, t in enumerate(tags) if t == tag and words[i]), key=words.__getitem__, default=None)
        if longest is not None:
            home = at = longest
            while at >= 0:
                frame[at], at = False, parents[at]
    within = [False] * len(keys)
    for i, tag in enumerate(tags):
        within[i] = i == home or i > 0 and within[parents[i]]
        if within[i] and 2 * words[i] > words[home] and tag not in ALWAYS_FRAME:
            frame[i] = False
    return frame


def tokens(page: str | None) -> tuple[list[tuple[str, str, int, str]], list[tuple[str, int, int]]]:
    """``(kind, key, block, text)`` in page order: kind ``w`` for text, ``t`` for tags, ``x`` for both in the frame.

    With them come the element, first token and end of every holder but the body.

    Parts of the frame never go into the text. Inside a container of content, an advertisement between
    paragraphs say, they do not count for the region either. On the level of the page, beside its
    navigation or footer, such a part starts with a token of kind ``f``, which sets stray words apart.
    """
    found, block, linked = [], 0, False
    keys, parents, words, named = ["body"], [-1], [0], [False]
    holders = [0]
    starts, ends = [0], [-1]
    opened: Counter[str] = Counter()
    for match in TOKEN.finditer(page or ""):
        text, tag = match["text"], (match["tag"] or "").lower()
        if text:
            if text.strip():
                found.append(("w", keys[holders[-1]], block, text, holders[-1]))
                words[holders[-1]] += 0 if linked else len(text.split())
        elif tag:
            if tag == "a":
                linked = not match["close"] and "href" in match["attrs"].lower()
            names = [n for found_in in NAMES.findall(match["attrs"]) for n in "".join(found_in).split()] if tag in HOLDERS else []
            key = f"{tag}.{names[0]}" if names else tag
            if tag in BLOCKS:
                block += 1
            if tag in HOLDERS:
                if not match["close"]:
                    parents.append(holders[-1])
                    holders.append(len(keys))
                    keys.append(key)
                    words.append(0)
                    named.append(tag in FRAME_TAGS or any(map(_names_frame, names)))
                    starts.append(len(found))
                    ends.append(-1)
                    opened[tag] += 1
                elif opened[tag]:
                    at = next(i for i in range(len(holders) - 1, 0, -1) if keys[holders[i]].split(".")[0] == tag)
                    found.append(("t", "/" + keys[holders[at]], block, "", holders[-1]))
                    for closed in holders[at:]:
                        ends[closed] = len(found)
                        opened[keys[closed].split(".")[0]] -= 1
                    del holders[at:]
                    continue
            found.append(("t", match["close"] + key, block, "", holders[-1]))

    own = words[:]
    for i in range(len(keys) - 1, 0, -1):
        words[parents[i]] += words[i]
    frame = _frame_parts(named, keys, parents, words)
    tags = [key.split(".")[0] for key in keys]
    page_level = {i for i, tag in enumerate(tags) if tag == "body"} | {p for p, tag in zip(parents, tags) if tag in ("nav", "header", "footer")}
    content: list[bool] = []
    parts: list[int] = []  # by holder: the outermost part of the frame around it, or -1
    for i, parent in enumerate(parents):
        content.append(i > 0 and content[parent] or tags[i] in ("article", "main") or own[i] > 0)
        outer = parts[parent] if i else -1
        parts.append(i if outer < 0 and frame[i] else outer)
    apart = {i for i in parts if i >= 0 and parents[i] in page_level and not content[parents[i]]}
    out = []
    for kind, key, block, text, holder in found:
        part = parts[holder]
        if part >= 0:
            kind = "f" if part in apart else "x"
            apart.discard(part)
        out.append((kind, key, block, text))
    return out, [(tag, start, end if end >= 0 else len(found)) for tag, start, end in zip(tags, starts, ends)][1:]


def train_weights(pages: list[str]) -> dict[tuple[str, str], float]:
    """Log odds of standing inside the main text, by token kind and key, from pages with an ``<article>``."""
    inside, outside = Counter(), Counter()
    for page in pages:
        depth = 0
        for kind, key, _, text in tokens(page)[0]:
            name = key.lstrip("/").split(".")[0]
            if kind == "t" and name == "article":
                depth += -1 if key[0] == "/" else 1
                outside[kind, key] += 1
                continue
            (inside if depth > 0 and kind in "wt" else outside)[kind, key] += len(text.split()) if text else 1
    return {k: log((inside[k] + 0.5) / (outside[k] + 0.5)) for k in inside.keys() | outside.keys()}


def _weight(weights: dict[tuple[str, str], float], kind: str, key: str) -> float:
    if kind == "x":
        return 0.0
    if kind == "f":
        return -8.0
    known = weights.get((kind, key))
    if known is None:
        return 1.0 if kind == "w" else -0.5
    return known if kind == "w" else min(known, 0.0)


def main_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The text of the highest-scoring region, without its parts that score negative.

    What is short and full of tags, such as a table of figures, scores low at the region's edge. So the region
    is extended to the end of the innermost element that holds it, and to the whole of an article.
    """
    found, elements = tokens(page)
    best = total = 0.0
    start, region = 0, (0, 0)
    scores = []
    for i, (kind, key, _, text) in enumerate(found):
        score = _weight(weights, kind, key) * (len(text.split()) if text else 1)
        scores.append(score)
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    around = min((e for e in elements if e[1] <= region[0] and region[1] <= e[2]), key=lambda e: e[2] - e[1], default=None)
    if around and best:
        region = (around[1] if around[0] in ("article", "main") else region[0], around[2])
    blocks: dict[int, list[str]] = {}
    for (kind, key, block, text), score in zip(found[slice(*region)], scores[slice(*region)]):
        if not text:
            blocks.setdefault(block, []).append(" " if key == "br" else "")
        elif score > 0:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, weights: dict[tuple[str, str], float]) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` of every page."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page, weights) for page in batch.column(2).to_pylist()]
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", "html"), step, f"page_id {kind}, url string, text string, n_chars bigint")


def labelled_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[str]:
    """A fixed pseudo-random choice of at most ``sample_pages`` pages that mark their main text."""
    marked = pages.where(F.contains(F.lower("html"), F.lit("<article"))).select("page_id")
    chosen = marked.orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    return [r["html"] for r in pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html").collect()]


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, data_dir, "pages")
    return extract_text(pages, train_weights(labelled_pages(pages)))
