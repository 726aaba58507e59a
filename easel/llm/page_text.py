"""Finds the main text of web pages by how much prose each tag path carries."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from easel.llm.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>|[^<]+|<""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is no page text.
SILENT = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "object", "canvas"}
# Those whose content is plain characters: only their own end tag ends them.
RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("style", "noscript", "textarea", "title", "iframe")}
# What matters within a script: its end tag, and comments, which may hold whole scripts.
SCRIPT_MARKS = re.compile(r"<!--(?!-?>)|-->|<(/?)script(?=[\s/>])", re.I)
# Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "input", "link", "meta", "source", "track"}
# Elements within a line of text; they neither end a block nor count in a path.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# What a start tag ends when it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Where such an implied end does not reach beyond.
FENCES = {"ul", "ol", "dl", "table", "body", "article", "section", "div", "main"}
# Elements, and words of class, id or role names, that mark what surrounds an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav|navigation|navbar|menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|disqus|related|recommended|share|sharing|social|"
    r"widget|pagination|pager|login|signup|search|complementary|contentinfo|toolbar)(?:$|[\s_-]|\d)",
    re.I,
)
# Elements that hold the article: their names tell what else the page or article has, as in class="has-sidebar".
HOLDERS = {"html", "body", "main", "article"}
PROSE_MARKS = re.compile(r"[.,;:!?…。，]")
# A path counts as prose from this share of the best path's score on.
LEAST_SHARE = 0.2
# Characters on one path from which on its text can overrule the names of elements.
LEAST_PROSE = 100


def _raw_end(html: str, name: str, at: int) -> int:
    """Where the end tag of a raw element stands whose content begins at `at`; the page's end if there is none."""
    if name != "script":
        end = RAW_ENDS[name].search(html, at)
        return end.start() if end else len(html)
    comment = inner = False
    for mark in SCRIPT_MARKS.finditer(html, at):
        if mark[0] == "<!--":
            comment = True
        elif mark[0] == "-->":
            comment = inner = False
        elif not mark[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return mark.start()
    return len(html)


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's text blocks in order, each with the path of block elements around it."""
    stack: list[str] = []
    blocks: list[tuple[tuple[str, ...], str]] = []
    text: list[str] = []
    silent = ""
    at = 0

    def close() -> None:
        if words := unescape("".join(text)).split():
            blocks.append((tuple(stack), " ".join(words)))
        text.clear()

    while token := TOKEN.match(html, at):
        at = token.end()
        name = (token[2] or "").lower()
        # Within a drawing these are elements like others.
        if (name == "script" or name in RAW_ENDS) and silent != "svg":
            if not token[1] and not token[3].endswith("/"):
                at = _raw_end(html, name, at)
            continue
        if silent:
            if token[1] and name == silent:
                silent = ""
            continue
        if not name:
            if token[0][:2] not in ("<!", "<?") or token[0] == "<":
                text.append(token[0])
        elif name == "br":
            text.append(" ")
        elif name in SILENT:
            if not token[1] and not token[3].endswith("/"):
                silent = name
        elif name in INLINE:
            continue
        else:
            close()
            if name in VOID:
                continue
            if token[1]:
                opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].split(".")[0] == name), None)
                if opened is not None:
                    del stack[opened:]
                continue
            if stack and stack[-1].split(".")[0] == "p":
                stack.pop()
            if name in ENDS:
                for i in range(len(stack) - 1, -1, -1):
                    open_name = stack[i].split(".")[0]
                    if open_name in ENDS[name]:
                        del stack[i:]
                        break
                    if open_name in FENCES:
                        break
            marks = " ".join(next(filter(None, m), "") for m in NAMES.findall(token[3]))
            stack.append(f"{name}.{marks}" if marks else name)
    close()
    return blocks


def _for_surroundings(marks: str) -> bool:
    """Whether names say nothing but that an element surrounds an article: related-work also has another word."""
    return any(all(ASIDE_WORDS.fullmatch(word) for word in re.split(r"[_-]", name)) for name in marks.split())


def around_article(path: tuple[str, ...], prose: tuple[str, ...] = ()) -> bool:
    """Whether a path leads through an element that surrounds articles rather than holds them.

    An article within another one may be a comment or a related article, so its names count.
    The elements around `prose` hold most of the page's prose: only plain names count there.
    """
    inside = within_article = False
    for i, element in enumerate(path):
        name, _, marks = element.partition(".")
        holds = name in HOLDERS and not (name == "article" and within_article)
        if name in ASIDE or name == "header" and not inside:
            return True
        if not holds and ASIDE_WORDS.search(marks) and (path[: i + 1] != prose[: i + 1] or _for_surroundings(marks)):
            return True
        inside = inside or name in ("article", "main")
        within_article = within_article or name == "article"
    return False


def path_scores(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], float]:
    """How much like prose the text of each tag path is.

    Text length and punctuation add up per path. Both ratios are smoothed over
    the paths that follow each other on the page and multiplied.
    """
    length: dict[tuple[str, ...], float] = defaultdict(float)
    marks: dict[tuple[str, ...], float] = defaultdict(float)
    count: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text in blocks:
        length[path] += len(text)
        marks[path] += len(PROSE_MARKS.findall(text))
        count[path] += 1
    order = list(length)

    def smooth(values: list[float]) -> list[float]:
        padded = [*values[:1], *values, *values[-1:]]
        return [(padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4 for i in range(len(values))]

    lengths = smooth([length[p] / count[p] ** 0.5 for p in order])
    prose = smooth([1 + marks[p] for p in order])
    return {p: a * b for p, a, b in zip(order, lengths, prose, strict=True)}


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one blank; '' if there is none.

    The paths above a share of the best score are prose, and with them all that
    shares their container, so that headings and short paragraphs stay. Names of
    elements only help: where they would leave out nearly all prose, as in
    class="social-sciences", the paths decide.
    """
    every = blocks_of(html or "")
    blocks = [(path, text) for path, text in every if not around_article(path)]
    score = path_scores(blocks)
    if len(blocks) < len(every):
        scores = path_scores(every)
        best = max(scores, key=scores.get)
        enough = sum(len(text) for path, text in every if path == best) >= LEAST_PROSE
        if enough and max(score.values(), default=0) < LEAST_SHARE * scores[best]:
            blocks = [(path, text) for path, text in every if not around_article(path, best)]
            score = path_scores(blocks)
    if not blocks:
        return ""
    least = LEAST_SHARE * max(score.values())
    # An article or main element is the container of all within; else it is the block's parent.
    containers = {_container(p) for p in score if score[p] >= least}
    return " ".join(text for path, text in blocks if any(path[: len(c)] == c for c in containers))


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    for name in ("article", "main"):
        for i, element in enumerate(path):
            if element.split(".")[0] == name:
                return path[: i + 1]
    return path[:-1]


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of pages; a null or empty page has text ''."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages")).selectExpr("*", "cast(char_length(text) as long) AS n_chars")
