"""Safety and audit columns: spreadsheet formula injection, HTML escaping,
credential redaction and masking, identifier formats, slugs, and
per-workspace column encryption."""

from __future__ import annotations

import hashlib
import hmac
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from leadspark.functions.jsonfields import is_json_object
from leadspark.functions.text import html_escape
from leadspark.operators.contacts import CONTACT_FIELDS

FORMULA_START = r"^\s*[=+\-@]"
# Keys whose values are always redacted (compared lower-cased, exactly).
SECRET_KEYS = ("password", "secret", "token", "apikey", "refreshtoken", "accesstoken", "creditcard")
# Substrings of key names whose string values are masked.
MASK_KEY_PARTS = ("key", "secret", "token", "password")
UUID_V4 = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$"


def melt(df: DataFrame, id_cols, value_cols, name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long: one row per (ids, column) with the column's value."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in value_cols])
    return df.select(*id_cols, F.inline(pairs))


def formula_injection_scan(contacts: DataFrame, columns=CONTACT_FIELDS) -> DataFrame:
    """Cells whose trimmed value starts with =, +, - or @."""
    long = melt(contacts, ["contact_id", "workspace_id"], columns)
    return long.where(F.col("value").rlike(FORMULA_START)).select("contact_id", "column", "workspace_id", "value")


def contact_html_escape(contacts: DataFrame, columns=("name", "company", "job_title", "location")) -> DataFrame:
    """Contact text columns with the five HTML special characters escaped."""
    return contacts.select("contact_id", *[html_escape(F.col(c)).alias(c) for c in columns])


def _redact(value, secret_keys):
    count = 0

    def walk(v):
        nonlocal count
        if isinstance(v, dict):
            out = {}
            for k, x in v.items():
                if str(k).lower() in secret_keys:
                    out[k] = "[REDACTED]"
                    count += 1
                else:
                    out[k] = walk(x)
            return out
        if isinstance(v, list):
            return [walk(x) if isinstance(x, (dict, list)) else x for x in v]
        return v

    return walk(value), count


@pandas_udf(T.StructType([T.StructField("redacted", T.StringType()), T.StructField("redacted_count", T.IntegerType())]))
def _redact_udf(texts: pd.Series) -> pd.DataFrame:
    keys = set(SECRET_KEYS)
    red, counts = [], []
    for t in texts:
        obj = json.loads(t)
        out, n = _redact(obj, keys)
        red.append(json.dumps(out, ensure_ascii=False, separators=(",", ":")))
        counts.append(n)
    return pd.DataFrame({"redacted": red, "redacted_count": counts})


def payload_redaction(contacts: DataFrame, column: str = "custom_fields") -> DataFrame:
    """Redact secret keys anywhere in a free-form JSON object.

    The walk over arbitrary nesting is a small per-row helper run on Arrow
    batches; rows are pre-filtered to JSON objects on the JVM side.
    """
    c = contacts.where(is_json_object(F.col(column)))
    r = c.select("contact_id", _redact_udf(F.col(column)).alias("r"))
    return r.select("contact_id", "r.redacted", "r.redacted_count")


def config_value_masking(contacts: DataFrame, column: str = "custom_fields") -> DataFrame:
    """Top-level string values of secret-looking keys: '****' + last four
    characters when longer than four."""
    m = F.when(is_json_object(F.col(column)), F.from_json(F.col(column), "map<string,variant>"))
    e = contacts.select("contact_id", F.explode(m).alias("key", "v"))
    secretish = None
    for part in MASK_KEY_PARTS:
        cond = F.lower("key").contains(part)
        secretish = cond if secretish is None else secretish | cond
    e = e.where(secretish & (F.schema_of_variant("v") == "STRING"))
    s = F.variant_get("v", "$", "string")
    masked = F.when(F.length(s) > 4, F.concat(F.lit("****"), F.substring(s, -4, 4))).otherwise(s)
    return e.select("contact_id", "key", masked.alias("masked_value"))


def uuid_report(columns: dict[str, Column | DataFrame]) -> DataFrame:
    """Checked / valid / invalid counts per named single-column frame."""
    parts = []
    for name, df in columns.items():
        v = df.select(F.col(df.columns[0]).alias("v"))
        parts.append(
            v.where(F.col("v").isNotNull()).agg(
                F.lit(name).alias("table_column"),
                F.count(F.lit(1)).alias("checked"),
                F.count_if(F.col("v").rlike(UUID_V4)).cast("long").alias("valid"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_column", "checked", "valid", (F.col("checked") - F.col("valid")).alias("invalid"))


def path_workspace(path: Column) -> Column:
    """The path segment after '/workspaces/', when present."""
    return F.when(path.contains("/workspaces/"), F.regexp_extract(path, r"/workspaces/([^/]*)", 1))


def workspace_slugs(workspaces: DataFrame) -> DataFrame:
    """Deterministic, unique URL slugs: cleaned name + 6 hex chars of SHA-256(id)."""
    base = F.lower("name")
    base = F.regexp_replace(base, r"[^a-z0-9\s-]", "")
    base = F.regexp_replace(base, r"[\s-]+", "-")
    base = F.regexp_replace(base, r"^-+|-+$", "")
    return workspaces.select(
        "workspace_id", base.alias("base"),
        F.concat(base, F.lit("-"), F.substring(F.sha2("workspace_id", 256), 1, 6)).alias("slug"),
    )


# ---- column encryption ------------------------------------------------------

def _hkdf_sha256(master: bytes, salt: bytes, info: bytes, length: int = 32) -> bytes:
    """HKDF (RFC 5869) with SHA-256."""
    prk = hmac.new(salt, master, hashlib.sha256).digest()
    out, block, counter = b"", b"", 1
    while len(out) < length:
        block = hmac.new(prk, block + info + bytes([counter]), hashlib.sha256).digest()
        out += block
        counter += 1
    return out[:length]


def workspace_keys(workspaces: DataFrame, master_secret: str, salt: str = "leadspark-columns") -> DataFrame:
    """256-bit keys for the workspaces that ``workspaces`` names (rows may
    repeat), derived with HKDF-SHA256 from a master secret on the executors."""
    master, salt_b = master_secret.encode(), salt.encode()

    @pandas_udf(T.BinaryType())
    def derive(ids: pd.Series) -> pd.Series:
        return ids.map(lambda w: _hkdf_sha256(master, salt_b, w.encode()))

    named = workspaces.select("workspace_id").where(F.col("workspace_id").isNotNull()).distinct()
    return named.select("workspace_id", derive(F.col("workspace_id")).alias("_key"))


def encrypt_columns(contacts: DataFrame, keys: DataFrame, columns=("email", "phone")) -> DataFrame:
    """AES-256-GCM (random 12-byte IV, authenticated) per workspace key;
    ciphertext as base64.  The key table has one row per workspace and is
    joined, not collected.  A contact without a key keeps its row, with null
    ciphertexts."""
    j = contacts.join(keys, "workspace_id", "left")
    enc = [F.base64(F.aes_encrypt(F.col(c).cast("binary"), F.col("_key"), F.lit("GCM"))).alias(f"{c}_enc") for c in columns]
    return j.select("contact_id", "workspace_id", *enc, "_key")


def decrypt_columns(encrypted: DataFrame, columns=("email", "phone")) -> DataFrame:
    """Decrypt the columns written by encrypt_columns (null when the key does not match)."""
    dec = [
        F.try_aes_decrypt(F.unbase64(F.col(f"{c}_enc")), F.col("_key"), F.lit("GCM")).cast("string").alias(c)
        for c in columns
    ]
    return encrypted.select("contact_id", "workspace_id", *dec)
