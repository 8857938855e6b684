"""Reading web pages as they are: markup that breaks the rules never stops the
reader, and elements whose end tags may be left out end where HTML says."""

from __future__ import annotations

from html.parser import HTMLParser

#: Elements without an end tag.
EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Open elements that a start tag ends, if they are innermost.
ENDED_BY = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}


class MarkupReader(HTMLParser):
    """The standard library's parser, which reads marked sections other than
    CDATA as comments, as browsers do."""

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)
