"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score positive and tags
negative; a linear scan finds the contiguous stretch with the largest sum, which
is the article. Tag scores are learned from labelled pages. Words of page
furniture (menus, notices, adverts, forms, comments) score negative as well, so
the stretch does not start in them. Within the element that a page marks as its
article, tags and furniture score zero: furniture is left out of the text there,
but neither links, lists nor adverts split the article.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, whole raw-text elements, then single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[/!?]?[a-zA-Z](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>|<[/!?]?[a-zA-Z][^<>]*>", re.S | re.I)
NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
ROLE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS_OF_ROLE = re.compile(r"[a-z]+|[A-Z][a-z]*")

FURNITURE_TAGS = frozenset("nav footer header aside form button dialog menu select svg".split())
FURNITURE_ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu "
    "nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
COMMENT_ROLES = frozenset(("comment", "comments"))
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
MARKED_ARTICLE = re.compile(r"<article[\s/>]", re.I)
NEVER_CLOSED = frozenset("area base br col embed hr img input link meta source track wbr".split())

WORD_SCORE = 1.0
FURNITURE_SCORE = -0.5
DEFAULT_TAG_SCORE = -0.4
# A link's two tags cost less than the one word it holds at least.
LOWEST_TAG_SCORE = -0.4
LABELLED_PAGES = 2_000


def is_furniture(name: str, tag: str, part: Callable[[Iterable[bool]], bool] = any) -> bool:
    """Whether an element holds page furniture by its name or its class, id or role:
    by any word of these, or with ``all`` only by a whole one."""
    if name in FURNITURE_TAGS:
        return True
    if name in ("body", "html", "main") or "=" not in tag:
        return False
    known = COMMENT_ROLES if name == "article" else FURNITURE_ROLES
    return any(part(w in known for w in words) for words in role_words(tag))


def role_words(tag: str) -> Iterator[list[str]]:
    """The words of each class, id, role and label: ``has-sidebar`` is one of two words."""
    for m in ROLE.finditer(tag):
        value = m[1] or m[2] or m[3] or ""
        for role in [value] if m[0][:4].lower() == "aria" else value.split():
            if words := [w.lower() for w in WORDS_OF_ROLE.findall(role)]:
                yield words


def wrappers(page: str) -> frozenset[int]:
    """Where elements start that hold most of the page's words, or of its article's,
    and that only a part of a compound name calls furniture, as in ``has-sidebar``.
    Words of other furniture do not count."""
    ends, opened = {}, defaultdict(list)
    for m in MARKUP.finditer(page):
        found = NAME.match(m[0])
        if not found or m[1]:
            continue
        name = found[2].lower()
        if not found[1] and name not in NEVER_CLOSED:
            opened[name].append(m.start())
            if is_furniture(name, m[0]) and not is_furniture(name, m[0], all):
                ends[m.start()] = len(page)
        elif found[1] and opened[name] and (start := opened[name].pop()) in ends:
            ends[start] = m.start()
    texts = [(at, len(text.split()), article) for _, text, furniture, article, at in walk(page, frozenset(ends), []) if text and not furniture]
    if any(n for _, n, article in texts if article):
        texts = [t for t in texts if t[2]]
    places, sums = [t[0] for t in texts], [0, *accumulate(t[1] for t in texts)]
    return frozenset(a for a, b in ends.items() if 2 * (sums[bisect(places, b)] - sums[bisect(places, a)]) > sums[-1])


def events(page: str) -> list[tuple[str, str, bool, bool, int]]:
    """The page in order as ``(tag name or "", text, in furniture, in article, place)``."""
    partly = []
    sequence = list(walk(page, frozenset(), partly))
    return list(walk(page, wrappers(page), [])) if partly else sequence


def walk(page: str, plain: frozenset[int], partly: list[int]) -> Iterator[tuple[str, str, bool, bool, int]]:
    """``events``, where elements that start at a place in ``plain`` are no furniture.
    Adds to ``partly`` where elements start that are furniture by a part of a name.
    A furniture element that is never closed ends with the article around it or at
    the next heading, article or main part. On pages without an article element the
    main part counts as one."""
    at, inside, depth = 0, "", 0
    # Whether each open article element is one, not a comment; and how many are.
    opened, articles = [], 0
    mark = "article" if MARKED_ARTICLE.search(page) else "main"
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield "", page[at:m.start()], bool(inside), articles > 0, at
        at = m.end()
        found = NAME.match(m[0])
        if not found or m[1]:
            continue
        closing, name = bool(found[1]), found[2].lower()
        furniture = not closing and name not in NEVER_CLOSED and m.start() not in plain and is_furniture(name, m[0])
        if furniture and not is_furniture(name, m[0], all):
            partly.append(m.start())
        if inside and name in ("article", "main", "h1") and not closing and not furniture:
            inside = ""
        if name == mark and not closing:
            opened.append(not furniture)
            articles += opened[-1]
        elif name == mark and opened and opened.pop():
            inside, articles = "", articles - 1
        if inside:
            if name == inside:
                depth += -1 if closing else 1
                inside = inside if depth else ""
        elif furniture:
            inside, depth = name, 1
        yield name, "", bool(inside), articles > 0, at
    if at < len(page):
        yield "", page[at:], bool(inside), articles > 0, at


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The blocks of the best-scoring stretch, one per line; references decoded,
    white space within a block made single spaces. Empty if no word scores."""
    sequence = events(page or "")
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, text, furniture, article, _) in enumerate(sequence):
        if not name and not furniture:
            total += len(text.split()) * WORD_SCORE
        elif not article:
            total += scores.get(name, DEFAULT_TAG_SCORE) if name else len(text.split()) * FURNITURE_SCORE
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_span = total, (start, i + 1)
    blocks, block = [], []
    for name, text, furniture, *_ in sequence[slice(*best_span)]:
        if name and name not in INLINE:
            blocks.append("".join(block))
            block = []
        elif name == "br":
            block.append(" ")
        elif text and not furniture:
            block.append(html.unescape(text))
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def learn_scores(pages: DataFrame, limit: int = LABELLED_PAGES) -> dict[str, float]:
    """Tag scores from pages that mark their article themselves (one ``article``
    element), about ``limit`` of them: those whose hash lies in the share of all hashes
    that so many pages fill. Equal pages count once.

    A tag scores the logarithm of how much rarer it is per word inside articles
    than outside, never above zero and never below ``LOWEST_TAG_SCORE``: a tag that
    the sample shows only outside may still stand in the articles of other pages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner, outer = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for name, text, _, within, _ in events(page):
                    (inner if within else outer)[name or " "] += 1 if name else len(text.split())
        names = sorted({*inner, *outer})
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([inner[n] for n in names], pa.int64()),
                                          pa.array([outer[n] for n in names], pa.int64())], ["name", "inner", "outer"])

    marked = (pages.where(F.regexp_count("html", F.lit("(?i)<article[ >]")) == 1)
              .select("html", F.xxhash64("html").alias("hash")))
    share = min(1.0, limit / max(marked.agg(F.approx_count_distinct("hash")).first()[0], 1))
    highest = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    labelled = marked.where(F.col("hash") <= highest).groupBy("hash").agg(F.first("html").alias("html")).select("html")
    # The count of words, which all scores need, comes first.
    rows = labelled.mapInArrow(count, "name string, inner long, outer long").groupBy("name").agg(
        F.sum("inner").alias("inner"), F.sum("outer").alias("outer")).orderBy(F.col("name") != " ", F.desc("outer"), "name").limit(500).collect()
    counts = {r["name"]: (r["inner"] + 1, r["outer"] + 1) for r in rows}
    if " " not in counts:
        return {}
    words_in, words_out = counts.pop(" ")
    ratios = {name: math.log(a / words_in) - math.log(b / words_out) for name, (a, b) in counts.items()}
    return {name: min(0.0, max(LOWEST_TAG_SCORE, ratio)) for name, ratio in ratios.items()}


def extract(pages: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page from its whole html. Null and
    empty pages, and pages of furniture alone, have an empty text; repeated rows
    are extracted each. Without ``scores`` they are learned from ``pages``."""
    own = learn_scores(pages) if scores is None else scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), own) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.where(F.col("page_id").isNotNull()).select("page_id", "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
