"""The main text of web pages, told from a site's frame by a style tree per host.

The pages of a host are merged into one tree: its nodes are the places an
element can have (tags with their class or id, from the root down).  For each
place the tree counts which contents and which layouts the pages put there.
Where nearly all pages agree, the entropy is low and the place belongs to the
frame; its branch is left out of every page.  Pages of a host with the same texts
count as one, or the article of a page with many addresses would look like frame.
Two versions of one article agree on nearly all their text, too: the fewer pages
agree on a place, the less of their text it may hold to count as frame.
Elements that say what they are,
such as ``nav``, ``form`` or a class named ``cookie-notice``, are left out on
any host, however few of its pages are known.

If a page marks its article (``article`` or ``main``), only that is read; the
article's own paragraphs and headings always count as content.

Defined cases: null or empty html gives an empty text; pages cut short are read
as far as they go; a null URL has the empty host; repeated rows count as one page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from types import MappingProxyType
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.shared import write_table
from humeur.llm.url_filter import host_of
from humeur.session import table

#: A place seen on several pages whose importance is below the limit belongs to the frame.  At this limit
#: up to seven pages must all agree.
LEAST_IMPORTANCE = 0.2

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|style|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_FRAME = frozenset("nav footer aside form button select menu dialog iframe object head".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT = _HEADINGS | frozenset("p blockquote pre li ul ol dl dt dd figure figcaption table tbody thead tr td th".split())
_ROOTS = frozenset("html body article main".split())
#: An element of the left kind ends an open one of the right kinds.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

_WORDS = ("ads?|advert\\w*|banner|sponsor\\w*|promo\\w*|cookies?|consent|gdpr|notice|notification|alert|popup|modal|"
          "newsletter|subscri\\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|"
          "respond|replies|disqus|share|sharing|social|related|recommended|widget|toolbar|pagination|login|signup")
_NOISE = re.compile(rf"(?:^|\s)(?!(?:has|with|no)[-_])(?:[\w]+[-_]+)*(?:{_WORDS})(?:$|[\s_-])", re.I)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())


def _describe(attributes: str) -> tuple[str, bool]:
    """The class or id that names the element, and whether it declares itself part of the frame or hidden."""
    name, noise = "", False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key in ("class", "id"):
            name = name or value.split(" ")[0]
            noise = noise or bool(_NOISE.search(value))
        elif key == "role":
            noise = noise or value.lower() in _ROLES
        elif key == "style":
            noise = noise or "display:none" in value.replace(" ", "").lower()
        else:
            noise = noise or value.lower() != "false"
    return name, noise


def blocks(page: str) -> Iterator[tuple[tuple, str]]:
    """Texts of a page's blocks in order, each with the elements around it: (tag, place, is frame)."""
    stack: list[tuple[str, int, bool]] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield tuple(stack), joined

    for part in _PARTS.finditer(page):
        text.append(page[at:part.start()])
        at = part.end()
        tag = (part[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag in ("br", "wbr", "img") or (part[1] and part[1].lower() == "textarea"):
                text.append(" " if tag != "wbr" else "")
            continue
        yield from flush()
        if tag in _VOID:
            continue
        if part[2]:
            held = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if held is not None:
                del stack[held:]
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ())
                         or (stack[-1][0] in _HEADINGS and tag in _HEADINGS)):
            stack.pop()
        name, noise = _describe(part[4]) if part[4] else ("", False)
        place = crc32(f"{tag}.{name}".encode("utf-8", "replace"), stack[-1][1] if stack else 0)
        stack.append((tag, place, tag in _FRAME or (noise and tag not in _ROOTS) or (noise and tag == "article")))
    text.append(page[at:])
    yield from flush()


def main_text(page: str | None, frame: Mapping[int, bool] = MappingProxyType({})) -> str:
    """The article of a page as blocks joined by an empty line.

    ``frame`` holds the places where pages agree, and whether to leave them out; the outermost one decides.
    """
    inside, outside, marked = [], [], False
    for around, text in blocks(page or ""):
        tags = [tag for tag, _, _ in around]
        article = next((i for i, tag in enumerate(tags) if tag in ("article", "main")), None)
        if any(noise for _, _, noise in around):
            continue
        if "header" in tags and (article is None or tags.index("header") < article or tags[-1] not in _HEADINGS):
            continue
        if next((frame[place] for tag, place, _ in around
                 if place in frame and not (tag in _ROOTS or (article is not None and tag in _TEXT))), False):
            continue
        marked = marked or article is not None
        (outside if article is None else inside).append(text)
    return "\n\n".join(inside if marked else outside)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each page's texts, and what it puts at each place: hashes of text and layout, and the share of its text."""
    for batch in batches:
        digests, pages = [], []
        for page in batch["html"].to_pylist():
            found: dict[int, list[int]] = {}
            total = 0
            digest = blake2b(digest_size=16)
            for around, text in blocks(page or ""):
                body = text.encode("utf-8", "replace")
                digest.update(body + b"\n")
                size = 0 if any(noise for _, _, noise in around) else len(text)
                total += size
                for _, place, _ in around:
                    seen = found.setdefault(place, [0, 0, 0])
                    seen[0] = crc32(body, seen[0])
                    seen[1] = crc32(around[-1][1].to_bytes(4, "little"), seen[1])
                    seen[2] += size
            digests.append(digest.digest())
            pages.append([{"place": place, "content": c, "layout": y, "share": size / max(total, 1)}
                          for place, (c, y, size) in found.items()])
        held = pa.list_(pa.struct([("place", pa.int64()), ("content", pa.int64()), ("layout", pa.int64()),
                                   ("share", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(digests, pa.binary()), pa.array(pages, held)],
                                         names=["host", "digest", "places"])


def site_frames(pages: DataFrame) -> DataFrame:
    """Per host the places of low importance, from the merged trees of its ``pages`` (host, html).

    Each is marked true if it is frame, and false if it holds too much of the text for so few pages.
    """
    n = F.col("n")
    distinct = (pages.mapInArrow(_places, "host string, digest binary, "
                                          "places array<struct<place: long, content: long, layout: long, share: double>>")
                .dropDuplicates(["host", "digest"]).select("host", F.inline("places")))
    values = F.expr("stack(2, 0, content, 1, layout) AS (kind, value)")
    kinds = (distinct.select("host", "place", "share", values)
             .groupBy("host", "place", "kind", "value").agg(F.count("*").alias("n"), F.sum("share").alias("share"))
             .groupBy("host", "place", "kind")
             .agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("agreed"), F.sum("share").alias("share"))
             .where("pages > 1"))
    entropy = 1 - F.col("agreed") / F.col("pages") / F.log("pages")
    # Each further page that agrees halves the text that must be left beside the place.
    fits = F.col("share") / F.col("pages") <= 1 - F.pow(F.lit(2.0), -F.col("pages"))
    return (kinds.groupBy("host", "place").agg(F.max(entropy).alias("importance"), F.every(fits).alias("fits"))
            .where(F.col("importance") < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("place", "fits"))).alias("frame")))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with their main ``text`` in place of the html."""
    @F.arrow_udf("string")
    def read(page: pa.Array, frame: pa.Array) -> pa.Array:
        return pa.array([main_text(p, dict(f or ())) for p, f in zip(page.to_pylist(), frame.to_pylist())], pa.string())

    hosted = pages.withColumn("__host", host_of(F.col("url")))
    # Written first, so that Spark knows its size: a small table is sent to the pages, which then stay where they are.
    frames = write_table(site_frames(hosted.select(F.col("__host").alias("host"), "html")), "site-frames")
    joined = hosted.join(frames.select(F.col("host").alias("__host"), F.col("frame").alias("__frame")), "__host", "left")
    kept = [c for c in pages.columns if c not in ("html", "text")]
    return joined.select(*kept, read("html", "__frame").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
