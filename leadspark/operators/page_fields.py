"""Fields of archived company, job posting and profile pages.

Each page is read once into its *facts*: the first text of every source that a
field may come from.  Which fact makes a field is chosen by Spark from
:data:`SOURCES`, best source first.
"""

from __future__ import annotations

import json
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from leadspark.functions.markup import EMPTY_ELEMENTS, ENDED_BY, MarkupReader

#: schema.org types that describe the subject of a page, per target type.
SUBJECT_TYPES = {
    "company_website": ("Organization", "LocalBusiness", "Corporation"),
    "job_posting": ("JobPosting",),
}


def _schema(target_type: str, name: str) -> list[str]:
    """A schema.org property: in the page's data, then in its markup."""
    return [f"{kind} {name}" for kind in SUBJECT_TYPES[target_type]] + [f"itemprop {name}"]


#: Where each field stands: schema.org properties, Open Graph and standard meta
#: tags, link schemes, headings, and the class names of the archived pages.
SOURCES = {
    "company_website": {
        "company_name": [*_schema("company_website", "name"), "tag h1", "meta og:title", "meta og:site_name"],
        "description": [*_schema("company_website", "description"), "meta description", "meta og:description"],
        "industry": _schema("company_website", "industry"),
        "employee_count_range": _schema("company_website", "numberOfEmployees"),
        "headquarters": [*_schema("company_website", "address"), "class location", "tag address"],
        "contact_email": [*_schema("company_website", "email"), "link mailto"],
        "contact_phone": [*_schema("company_website", "telephone"), "link tel"],
    },
    "job_posting": {
        "job_title": [*_schema("job_posting", "title"), "tag h1", "meta og:title"],
        "company_name": [*_schema("job_posting", "hiringOrganization"), "meta og:site_name"],
        "location": [*_schema("job_posting", "jobLocation"), "class location"],
        "salary_range": _schema("job_posting", "baseSalary"),
        "description": [*_schema("job_posting", "description"), "meta description", "meta og:description"],
    },
    "linkedin_profile": {
        "name": ["class top-card__name", "Person name", "tag h1"],
        "headline": ["class top-card__headline", "Person jobTitle"],
        "current_company": ["Person worksFor"],
        "location": ["class top-card__location", "Person address"],
        "summary": ["Person description"],
    },
}
WANTED = frozenset(source for fields in SOURCES.values() for sources in fields.values() for source in sources)
SUBJECTS = frozenset(source.split()[0] for source in WANTED if source[0].isupper())


def _tidy(text: str) -> str:
    return " ".join(text.split())


def plain(value) -> str:
    """A schema.org value as text: places as locality, region and country,
    amounts as currency and range, other things by their name."""
    if isinstance(value, list):
        return plain(value[0]) if value else ""
    if not isinstance(value, dict):
        return "" if value is None or isinstance(value, bool) else _tidy(str(value))
    if "address" in value:
        return plain(value["address"])
    place = [plain(value.get(k)) for k in ("addressLocality", "addressRegion", "addressCountry")]
    if any(place):
        return ", ".join(p for p in place if p)
    ends = [plain(value.get(k)) for k in ("minValue", "maxValue")]
    amount = "-".join(e for e in ends if e) or plain(value.get("value"))
    return _tidy(f"{plain(value.get('currency'))} {amount}") if amount else plain(value.get("name"))


class FactReader(MarkupReader):
    """Collects the first text of each wanted source of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.facts: dict[str, str] = {}
        self._said: list[str] = []
        self._data: list[str] | None = None
        # Open elements with the sources that they speak for and where their text begins; of nested ones only the outer.
        self._open: list[tuple[str, set[str], int]] = []
        self._speaking: set[str] = set()
        self._tags: dict[str, int] = {}

    def _found(self, source: str, text: str) -> None:
        if source in WANTED and (text := _tidy(text)):
            self.facts.setdefault(source, text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        own = {k: v or "" for k, v in reversed(attrs)}
        if tag == "meta":
            self._found(f"meta {(own.get('property') or own.get('name', '')).lower()}", own.get("content", ""))
        elif tag == "a":
            scheme, _, rest = own.get("href", "").partition(":")
            self._found(f"link {scheme.strip().lower()}", unquote(rest.partition("?")[0]))
        names = [f"tag {tag}", *(f"itemprop {p}" for p in own.get("itemprop", "").split()), *(f"class {c}" for c in own.get("class", "").split())]
        if "content" in own:
            for name in names[1:]:
                self._found(name, own["content"])
        if tag in EMPTY_ELEMENTS:
            return
        while self._open and self._open[-1][0] in ENDED_BY.get(tag, ()):
            self._end()
        if tag == "script":
            self._data = [] if own.get("type", "").strip().lower() == "application/ld+json" else None
        sources = (WANTED.intersection(names) - self._speaking).difference(self.facts)
        self._speaking |= sources
        self._open.append((tag, sources, len(self._said)))
        self._tags[tag] = self._tags.get(tag, 0) + 1

    def _end(self) -> str:
        tag, sources, start = self._open.pop()
        self._tags[tag] -= 1
        self._speaking -= sources
        if sources:
            text = "".join(self._said[start:])
            for source in sources:
                self._found(source, text)
        if tag == "script" and self._data is not None:
            self._read_data("".join(self._data))
            self._data = None
        return tag

    def handle_endtag(self, tag: str) -> None:
        while self._tags.get(tag) and self._end() != tag:
            pass

    def handle_data(self, data: str) -> None:
        inside = self._open[-1][0] if self._open else ""
        if inside == "script" and self._data is not None:
            self._data.append(data)
        elif inside not in ("script", "style"):
            self._said.append(data)

    def _read_data(self, block: str) -> None:
        """The properties of the first object of each subject type."""
        try:
            found = json.loads(block)
        except (ValueError, RecursionError):
            return
        for item in found if isinstance(found, list) else [found]:
            kind = item.get("@type") if isinstance(item, dict) else None
            if isinstance(kind, str) and kind in SUBJECTS:
                for name, value in item.items():
                    self._found(f"{kind} {name}", plain(value))

    def close(self) -> None:
        super().close()
        while self._open:
            self._end()


def page_facts(html: str | None) -> dict[str, str]:
    """The facts of one page by source; none for a null page."""
    reader = FactReader()
    reader.feed(html or "")
    reader.close()
    return reader.facts


def facts_of_page(html: Column) -> Column:
    """The facts of a page as a map from source to text."""

    @pandas_udf("array<struct<source: string, text: string>>")
    def read(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: list(page_facts(page).items()))

    return F.map_from_entries(read(html))


def field_columns(facts: Column, target_type: str) -> dict[str, Column]:
    """Each field of a target type: the text of its best source that the page
    has.  A profile without an employer has the one that its headline names."""
    found = {field: F.coalesce(*[facts[source] for source in sources]) for field, sources in SOURCES[target_type].items()}
    if target_type == "linkedin_profile":
        named = F.regexp_extract(found["headline"], r"^.* at (.+)$", 1)
        found["current_company"] = F.coalesce(found["current_company"], F.when(named != "", named))
    return found
