"""Parse HTML pages into text blocks: headings, paragraphs, list items and table rows."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Elements whose content is not visible page text.
HIDDEN_TAGS = {"script", "style", "template", "noscript", "svg", "select", "iframe"}
# Elements that group blocks, and the tags and ARIA roles that mark boilerplate.
CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "header",
    "form",
    "figure",
    "nav",
    "aside",
    "footer",
}
BOILERPLATE_TAGS_AND_ROLES = {
    "nav",
    "aside",
    "footer",
    "navigation",
    "banner",
    "complementary",
    "contentinfo",
    "search",
}
# Elements that start a block, mapped to their Markdown prefix.
MARKDOWN_PREFIXES = {f"h{level}": "#" * level + " " for level in range(1, 7)} | {
    "li": "- ",
    "blockquote": "> ",
}
MARKDOWN_PREFIXES |= dict.fromkeys(
    [
        "title",
        "p",
        "pre",
        "tr",
        "table",
        "caption",
        "ul",
        "ol",
        "dt",
        "dd",
        "address",
        "hr",
    ],
    "",
)
REGION_DEPTH = 4

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "region": pa.string(),
            "text": pa.string(),
            "is_link": pa.bool_(),
        }
    ),
)
_WHITESPACE_RUN = re.compile(r"[ \t\r\n\f]+")


def extract_html_blocks(html: Column) -> Column:
    """Extract a page's blocks in document order, skipping those marked up as navigation or other boilerplate.

    Each block has a ``kind`` (its tag), Markdown ``text``, an ``is_link`` flag (mostly link text) and a ``region``
    (its innermost enclosing containers, such as ``main/div.news``). Null input yields an empty array.
    """

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_BlockParser().cut(page.as_py() or "") for page in pages], _BLOCKS_TYPE
        )

    return parse_pages.asNondeterministic()(html)


def blocks_to_markdown(blocks: Column) -> Column:
    """Join all blocks except the title as Markdown. Consecutive list items and table rows stay on adjacent lines."""
    text = F.array_join(
        F.filter(blocks, lambda block: block["kind"] != "title")["text"], "\n\n"
    )
    return F.regexp_replace(text, r"(?m)^(([-|] ).*+\n)\n(?=\2)", "$1")


class _BlockParser(HTMLParser):
    """HTML block parser that tolerates unclosed elements and unmatched end tags."""

    def cut(self, page: str) -> list[tuple]:
        self.blocks, self.around, self.parts, self.linked = [], [], [], 0
        self.kind, self.hiding, self.in_link = "p", None, False
        # HTMLParser fails on unknown marked sections, which browsers treat as comments.
        self.feed(page.replace("<![", "<! ["))
        self.close()
        self._end_block()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hiding or tag in HIDDEN_TAGS:
            self.hiding = self.hiding or tag
        elif tag in CONTAINER_TAGS:
            self._end_block()
            attributes = {name: value or "" for name, value in attrs}
            name = re.sub(
                r"\d+",
                "",
                "".join(
                    (attributes.get("class") or attributes.get("id", "")).split()[:1]
                ),
            )
            is_boilerplate = (
                bool(BOILERPLATE_TAGS_AND_ROLES & {tag, attributes.get("role")})
                or "hidden" in attributes
                or self._in_furniture()
            )
            self.around.append((tag, f"{tag}.{name}" if name else tag, is_boilerplate))
        elif tag in MARKDOWN_PREFIXES:
            self._end_block()
            # A paragraph at the start of a list item or blockquote inherits its Markdown prefix.
            self.kind = self.kind if tag == "p" else tag
        elif tag in ("br", "td", "th"):
            self.parts.append("\n" if tag == "br" else " | ")
        self.in_link |= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if self.hiding:
            self.hiding = None if tag == self.hiding else self.hiding
        elif tag in MARKDOWN_PREFIXES or tag in CONTAINER_TAGS:
            self._end_block()
            self.kind = "p"
            depths = (
                depth
                for depth in reversed(range(len(self.around)))
                if self.around[depth][0] == tag
            )
            if tag in CONTAINER_TAGS:
                del self.around[next(depths, len(self.around)) :]
        self.in_link &= tag != "a"

    def handle_data(self, data: str) -> None:
        if not self.hiding:
            self.parts.append(
                data if self.kind == "pre" else _WHITESPACE_RUN.sub(" ", data)
            )
            self.linked += len(data.strip()) * self.in_link

    def _in_furniture(self) -> bool:
        return bool(self.around) and self.around[-1][2]

    def _end_block(self) -> None:
        text = "".join(self.parts)
        text = (
            text.strip("\n")
            if self.kind == "pre"
            else re.sub(" ?\n ?", "\n", re.sub(" +", " ", text)).strip()
        )
        if text.replace("|", "").strip():
            if not self._in_furniture():
                region = "/".join(label for _, label, _ in self.around[-REGION_DEPTH:])
                markdown = (
                    MARKDOWN_PREFIXES[self.kind] + text + " |" * (self.kind == "tr")
                )
                self.blocks.append(
                    (self.kind, region, markdown, 2 * self.linked > len(text))
                )
            self.kind, self.in_link = "p", False
        self.parts, self.linked = [], 0
