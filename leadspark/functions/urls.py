"""URL pieces as Column expressions: scheme, network location, host, query
rewriting with form encoding, IPv4 literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PARTS = r"^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
IPV4 = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"
# Query parameters dropped by normalisation (besides every utm_* name).
TRACKING_PARAMS = ("fbclid", "gclid")
# Private / special IPv4 ranges rejected as scrape targets: (first octets, prefix bits).
PRIVATE_V4 = (("10.0.0.0", 8), ("172.16.0.0", 12), ("192.168.0.0", 16), ("127.0.0.0", 8), ("169.254.0.0", 16), ("0.0.0.0", 8))


def netloc_or_head(u: Column) -> Column:
    """Network location (between '//' and the next '/', '?' or '#', port
    kept), or the text up to the first '/' when there is no '//'."""
    return F.when(u.contains("//"), F.regexp_extract(u, r"//([^/?#]*)", 1)).otherwise(F.regexp_extract(u, r"^([^/]*)", 1))


def form_encode(c: Column) -> Column:
    """application/x-www-form-urlencoded text (space as '+'; letters, digits
    and _.-~ kept)."""
    e = F.url_encode(c)
    return F.replace(F.replace(e, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def form_decode(c: Column) -> Column:
    """Form-decoded text ('+' as space, percent escapes), unchanged when invalid."""
    return F.coalesce(F.try_url_decode(c), c)


def normalize_url(u: Column) -> Column:
    """Force https, drop tracking parameters and the fragment, re-encode the
    remaining parameters grouped by name in order of first appearance."""
    t = F.trim(u)
    prefixed = (
        F.when(t.startswith("http://") | t.startswith("https://"), t)
        .when(t.startswith("//"), F.concat(F.lit("https:"), t))
        .otherwise(F.concat(F.lit("https://"), t))
    )
    netloc = F.regexp_extract(prefixed, URL_PARTS, 2)
    path = F.regexp_extract(prefixed, URL_PARTS, 3)
    query = F.substring(F.regexp_extract(prefixed, URL_PARTS, 4), 2, 1 << 30)
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")
    pairs = F.transform(
        pieces,
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(p.contains("="), form_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30))).otherwise(F.lit("")).alias("v"),
        ),
    )
    kept = F.filter(pairs, lambda x: ~(F.lower(x["k"]).startswith("utm_") | F.lower(x["k"]).isin(*TRACKING_PARAMS)))
    names = F.transform(kept, lambda x: x["k"])
    ordered = F.array_sort(
        F.transform(kept, lambda x, i: F.struct(F.array_position(names, x["k"]).alias("f"), i.alias("i"), x["k"].alias("k"), x["v"].alias("v")))
    )
    q = F.array_join(F.transform(ordered, lambda x: F.concat(form_encode(x["k"]), F.lit("="), form_encode(x["v"]))), "&")
    rebuilt = F.concat(F.lit("https://"), netloc, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), q)).otherwise(F.lit("")))
    return F.when(t == "", F.lit("")).otherwise(rebuilt)


def scheme(u: Column) -> Column:
    """Lower-cased text before '://', or empty."""
    return F.when(u.contains("://"), F.lower(F.substring_index(u, "://", 1))).otherwise(F.lit(""))


def host(u: Column) -> Column:
    """Host of the network location: no user info, no port, lower-cased."""
    loc = F.when(u.contains("://"), F.regexp_extract(u, r"://([^/?#]*)", 1)).when(
        u.startswith("//"), F.regexp_extract(u, r"^//([^/?#]*)", 1)
    ).otherwise(F.lit(""))
    no_user = F.substring_index(loc, "@", -1)
    h = F.when(no_user.startswith("["), F.regexp_extract(no_user, r"^\[([^\]]*)\]", 1)).otherwise(F.substring_index(no_user, ":", 1))
    return F.lower(h)


def ipv4_number(h: Column) -> Column:
    """IPv4 literal as a number (null when not a dotted-quad literal)."""
    parts = F.split(h, r"\.")
    n = F.lit(0).cast("long")
    for i in range(4):
        n = n * 256 + F.try_element_at(parts, F.lit(i + 1)).cast("long")
    return F.when(h.rlike(IPV4), n)


def _v4(addr: str) -> int:
    a, b, c, d = (int(x) for x in addr.split("."))
    return ((a * 256 + b) * 256 + c) * 256 + d


def is_private_v4(h: Column) -> Column:
    """True when the host is an IPv4 literal in a private or special range."""
    n = ipv4_number(h)
    cond = F.lit(False)
    for base, bits in PRIVATE_V4:
        lo = _v4(base)
        hi = lo + (1 << (32 - bits)) - 1
        cond = cond | n.between(lo, hi)
    return F.coalesce(cond, F.lit(False))
