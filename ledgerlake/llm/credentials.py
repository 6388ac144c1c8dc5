"""Secret scanning with multipart credential linking.

Three kinds are reported wherever they occur: assignments (``password = ...``), access key ids and long runs of hex
digits. Other parts are too weak alone: a bare 40-character key, an account name, or an address of a service. They
are reported only where complementary parts stand within ``SCOPE`` characters of each other: an identifier with a
secret, or an address with a secret. The link is an interval join on document and position bucket, so that no
document is compared with another and no two distant parts of a long text meet.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.arrays import let, match_spans, without_spans
from ledgerlake.session import stage, table_path

SCOPE = 200
MASK = "[secret]"

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
BARE_KEY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])"
ACCOUNT = r"""(?i)(?<![a-z0-9])(?:user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?[a-z0-9_.@-]{3,}"""
ADDRESS = r"(?i)(?<![a-z0-9])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[a-z0-9_.:@/-]{4,}"

BASE_KINDS = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,kind:int,end:int>>"
# Position of each kind in the order in which spans with the same start are listed.
_ORDER = (*BASE_KINDS, "key", "account", "address")
_ROLE = {"assign": "secret", "access": "identifier", "hex": "secret", "key": "secret", "account": "identifier",
         "address": "address"}


def _spans(kind: str, text: Column, pattern: str, when: Column | None = None) -> Column:
    """Spans of one kind; ``when`` is a cheap test that every text with a match passes."""
    found = match_spans(text, pattern)
    if kind == "assign":
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    found = F.transform(found, lambda s: F.struct(s["start"], F.lit(_ORDER.index(kind)).alias("kind"), s["end"]))
    return F.when(text.rlike(pattern) if when is None else when, found).otherwise(F.array()).cast(_SPANS)


def _contains_any(text: Column, parts) -> Column:
    return reduce(Column.__or__, [F.contains(text, F.lit(p)) for p in parts])


def _parts(text: Column) -> Column:
    """Spans of all kinds, weak ones only where the text also holds a part that can complement them."""
    lower = F.lower(text)

    def weak(base: Column) -> Column:
        spans = F.concat(_spans("key", text, BARE_KEY), _spans("account", text, ACCOUNT, _contains_any(
            lower, ("user", "login", "account", "client"))), _spans("address", text, ADDRESS, F.contains(text, F.lit("://"))))
        return let(spans, lambda more: F.sort_array(F.concat(base, more)))

    base = F.concat(_spans("assign", text, ASSIGN, _contains_any(lower, _KEYWORDS)),
                    _spans("access", text, ACCESS, F.contains(text, F.lit("AKIA"))), _spans("hex", text, HEX))
    return let(base, weak)


def _is(kind: Column, role: str) -> Column:
    return kind.isin([k for k, name in enumerate(_ORDER) if _ROLE[name] == role])


def _linked(parts: DataFrame) -> DataFrame:
    """Weak spans of each ``key`` that have a complementary part within the scope."""
    mixed = F.exists("parts", lambda s: _is(s["kind"], "secret")) & F.exists("parts", lambda s: ~_is(s["kind"], "secret")) \
        & F.exists("parts", lambda s: s["kind"] >= len(BASE_KINDS))
    placed = parts.filter(mixed).select("key", F.explode("parts").alias("part"))
    bucket = lambda at: F.floor(at / SCOPE)
    reach = F.sequence(bucket(F.col("part.start") - SCOPE), bucket(F.col("part.end") + SCOPE))
    secrets = (placed.filter(_is(F.col("part.kind"), "secret"))
               .select("key", F.col("part").alias("secret"), F.explode(reach).alias("bucket")))
    others = placed.filter(~_is(F.col("part.kind"), "secret")).select(
        "key", F.col("part").alias("other"),
        F.explode(F.sequence(bucket(F.col("part.start")), bucket(F.col("part.end")))).alias("bucket"))
    near = (F.col("secret.start") <= F.col("other.end") + SCOPE) & (F.col("other.start") <= F.col("secret.end") + SCOPE)
    pairs = secrets.join(others, ["key", "bucket"]).filter(near)
    return (pairs.select("key", F.explode(F.array("secret", "other")).alias("part"))
            .filter(F.col("part.kind") >= len(BASE_KINDS)).groupBy("key").agg(F.collect_set("part").alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end; code points, end exclusive) of every row of ``docs``, in order.

    ``kind`` is a position in ``assign, access, hex, key, account, address``. A null text is empty. Rows that
    repeat, or share an id, are scanned each for itself. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    parts = stage(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("key"), _parts(F.col("text")).alias("parts")), "secret_parts")
    base = F.filter("parts", lambda s: s["kind"] < len(BASE_KINDS))
    linked = F.coalesce("linked", F.array().cast(_SPANS))
    return parts.join(_linked(parts), "key", "left").select("doc_id", F.sort_array(F.concat(base, linked)).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mask``; overlapping spans are replaced as one.

    All rows stay, and texts without a finding (or null) are unchanged. Equal texts have equal findings, so weak
    parts are linked once for each distinct text that has any.
    """
    row = docs.select(F.struct("*").alias("row"), _parts(F.col("text")).alias("parts"),
                      F.sha2("text", 256).alias("key"))
    weak = row.filter(F.exists("parts", lambda s: s["kind"] >= len(BASE_KINDS)))
    linked = stage(_linked(weak.select("key", "parts").dropDuplicates(["key"])), "linked_secrets")
    base = F.filter("parts", lambda s: s["kind"] < len(BASE_KINDS))
    spans = F.sort_array(F.concat(base, F.coalesce("linked", F.array().cast(_SPANS))))
    text = F.col("row.text")
    masked = let(spans, lambda s: F.when(F.size(s) == 0, text).otherwise(without_spans(text, s, mask)))
    return row.join(linked, "key", "left").select(F.col("row").withField("text", masked).alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    kind = lambda s: F.get(F.array(*map(F.lit, _ORDER)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(table_path(source_dir, "documents")))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{BASE_KINDS[k]}")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, range(3)), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
