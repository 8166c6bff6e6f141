"""Main text of web pages: the article without menus, notices, adverts, forms and reader comments."""

from __future__ import annotations

from collections.abc import Iterator
from html import escape
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .block_labels import Blocks, fit_weights, label_scores, new_weights, path_vectors
from .page_blocks import Paths, page_blocks

#: Pages that the labeller is fitted on, about; their text also fills the made-up layouts.
TRAINING_PAGES = 300
#: Made-up page layouts that it is fitted on as well.
TRAINING_LAYOUTS = 2000
#: Characters of markup whose blocks are labelled together.
SLICE_CHARS = 8 << 20

#: Marks main text in made-up pages; a character without a meaning.
MAIN = "\ue000"

#: Elements and names of what stands around an article.
AROUND = {
    "menu": ("nav div ul section", "nav menu navbar navigation breadcrumb breadcrumbs toc pagination pager tabs sitemap"),
    "header": ("header div", "header masthead topbar toolbar branding site-header"),
    "footer": ("footer div", "footer bottom colophon site-footer copyright legal imprint"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended popular trending rail complementary more"),
    "notice": ("div section dialog", "cookie consent notice gdpr alert paywall modal popup privacy warning disclaimer overlay"),
    "advert": ("div aside section", "ad ads advert advertisement advertising sponsored sponsor promo promotion banner"),
    "form": ("form div section", "form search login signup newsletter subscribe subscription register contact"),
    "comments": ("section div ol aside ul", "comments comment commentlist discussion replies reply responses respond disqus reactions"),
    "share": ("div ul", "share social follow tags meta byline author buttons"),
}
_MARKS = {name for _, names in AROUND.values() for name in names.replace("-", " ").split() if name not in ("site", "more")}
_MARKS |= {"nav", "header", "footer", "aside", "form", "dialog", "button", "select", "fieldset"}
_ARTICLE = ("article main div section td", "article content post entry story body text main post-content article-body entry-content")


def marked_labels(blocks: list[tuple[str, int, float]], paths: Paths) -> np.ndarray | None:
    """Labels of a page that marks its article as such, or None: main text is in it, but in nothing that stands around it."""
    out = np.zeros(len(blocks), np.float32)
    for i, (_, path, _) in enumerate(blocks):
        elements = paths.of(path)
        inside = next((k for k, e in enumerate(elements) if e.split(" ")[0] in ("article", "main")), None)
        if inside is not None:
            out[i] = not any(_MARKS & set(e.replace("-", " ").replace("_", " ").split()) for e in elements[:inside])
    return out if out.any() else None


def drawn_layout(draw: Random, sentences: list[str], phrases: list[str]) -> str:
    """A made-up page around given texts; the blocks of its main text start with ``MAIN``."""

    def text(own: bool, long: bool) -> str:
        return (MAIN if own else "") + escape(draw.choice(sentences if long else phrases))

    def element(kinds: str, names: str, content: str) -> str:
        tag, name = draw.choice(kinds.split()), draw.choice(names.split())
        mark = draw.choice([f' class="{name}"', f" id='{name}'", f' class="c{draw.randrange(99)} {name}"'])
        if tag in ("article", "main", "nav", "header", "footer", "aside", "form") and draw.random() < 0.6:
            mark = ""
        wrap = draw.random() < 0.3
        return f"<{tag}{mark}>{'<div>' * wrap}{content}{'</div>' * wrap}</{tag}>"

    def around(kind: str) -> str:
        if kind in ("menu", "share", "sidebar", "footer") and draw.random() < 0.6:
            items = "".join([f'<li><a href="/{i}">{text(False, False)}</a></li>' for i in range(draw.randint(2, 9))])
            return element(*AROUND[kind], f"<ul>{items}</ul>")
        if kind == "comments":
            rows = [f"<h4>{text(False, False)}</h4><p>{text(False, True)}</p>" for _ in range(draw.randint(1, 8))]
            item = draw.choice(["li", "div", "article"])
            return element(*AROUND[kind], "".join([f"<{item}>{r}</{item}>" for r in rows]))
        if kind == "form":
            return element(*AROUND[kind], f"<label>{text(False, False)}</label><input><button>{text(False, False)}</button>")
        tag = draw.choice(["p", "div", "span", "h3", "small"])
        return element(*AROUND[kind], "".join([f"<{tag}>{text(False, draw.random() < 0.6)}</{tag}>" for _ in range(draw.randint(1, 3))]))

    def some(kinds: str, share: float) -> str:
        return "".join([around(kind) for kind in kinds.split() if draw.random() < share])

    def article() -> str:
        out = [f"<h1>{text(True, False)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 21])):
            kind = draw.random()
            if kind < 0.75:
                out.append(f"<p>{draw.choice(['', '', '<b>'])}{text(True, draw.random() < 0.85)}{draw.choice(['</p>', '</p>', '<br>'])}")
            elif kind < 0.83:
                out.append(f"<h2>{text(True, False)}</h2>")
            elif kind < 0.9:
                out.append("<ul>" + "".join([f"<li>{text(True, draw.random() < 0.5)}</li>" for _ in range(3)]) + "</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote>{text(True, True)}</blockquote><table><tr><td>{text(True, False)}</td></tr></table>")
            else:
                out.append(some("advert share sidebar form notice", 0.3))
        return "".join(out)

    before = some("notice header menu advert share form", 0.5)
    content = article()
    inner = some("share advert comments sidebar footer", 0.25)
    if draw.random() < 0.9:
        content = element(*_ARTICLE, content + inner)
    after = some("share comments sidebar advert form notice footer", 0.45)
    return f"<html><head><title>{escape(phrases[0])}</title></head><body>{before}{content}{after}</body></html>"


def fit_labeller(pages: DataFrame, html: str = "html", rows: int = TRAINING_PAGES) -> dict[str, np.ndarray]:
    """Fit the block labeller on about ``rows`` pages, drawn by a hash of their markup, and on made-up layouts.

    A page teaches by its own markup if that names the article. The layouts, filled with the text of the same
    pages, add notices, forms, comments and the other parts that a sample may lack. One task fits the
    network; without pages the layouts hold plain words.
    """
    share = min(1.0, rows / max(pages.count(), 1))
    drawn = F.pmod(F.xxhash64(html), F.lit(1 << 30)) <= int(share * (1 << 30))
    sample = pages.select(F.col(html).cast("string").alias("html")).filter(drawn).limit(4 * rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sorted(x for batch in batches for x in batch.column(0).to_pylist() if x)
        weights = fit_weights(*training_blocks(own, TRAINING_LAYOUTS))
        values = pa.array([v.astype("<f4").tobytes() for v in weights.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(weights)), values], ["name", "value"])

    found = {r["name"]: np.frombuffer(r["value"], "<f4") for r in sample.coalesce(1).mapInArrow(fit, "name string, value binary").collect()}
    return {name: found[name].reshape(v.shape) for name, v in new_weights().items()}


def training_blocks(sample: list[str], layouts: int) -> tuple[Blocks, np.ndarray]:
    """Labelled blocks of the pages that mark their article, and of made-up layouts with their text."""
    paths, read, labels = Paths(), [], []
    for page in sample:
        blocks = page_blocks(page, paths)
        marked = marked_labels(blocks, paths)
        if marked is not None:
            read.append(blocks)
            labels.append(marked)
    texts = sorted({b[0] for blocks in read for b in blocks}) or ["Plain words.", "Some more plain words in a longer sentence, for want of any page."]
    sentences = [t for t in texts if len(t) > 60] or texts
    phrases = [t for t in texts if len(t) <= 60] or texts
    draw = Random(3)
    for _ in range(layouts):
        own = [draw.sample(x, min(40, len(x))) for x in (sentences, phrases)]
        blocks = page_blocks(drawn_layout(draw, *own), paths)
        read.append([(text.lstrip(MAIN), path, links) for text, path, links in blocks])
        labels.append(np.array([text[0] == MAIN for text, _, _ in blocks], np.float32))
    return Blocks(read, path_vectors(paths)), np.concatenate(labels)


def main_text(weights: dict[str, np.ndarray], html: Column) -> Column:
    """The main text of each page, from its whole markup.

    Blocks keep their order and are joined by two line feeds; within a block white space is one space. Null
    and empty pages, and pages without main text, give an empty text. A page is labelled as a whole, however
    long it is.
    """

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([text for pages in page_slices(column) for text in texts_of(pages, weights)], pa.string())

    return extract(html.cast("string"))


def page_slices(column: pa.Array) -> Iterator[list[str]]:
    """The pages of a column, a few million characters at a time."""
    pages, size = [], 0
    for value in column:
        pages.append(value.as_py() or "")
        size += len(pages[-1])
        if size > SLICE_CHARS:
            yield pages
            pages, size = [], 0
    yield pages


def texts_of(pages: list[str], weights: dict[str, np.ndarray]) -> list[str]:
    """The main text of each of some pages."""
    paths = Paths()
    read = [page_blocks(page, paths) for page in pages]
    blocks = Blocks(read, path_vectors(paths))
    main = (label_scores(weights, blocks) > 0).tolist()
    return [
        "\n\n".join([text for (text, _, _), own in zip(page, main[first : first + len(page)]) if own])
        for page, first in zip(read, blocks.bounds.tolist())
    ]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its address and number of characters. An empty table gives no rows."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text(fit_labeller(pages), F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
